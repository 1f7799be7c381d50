"""Strict JSON parsing, and serialization with consistent escaping."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewright.functions.text import count_char, replaced, trim_ends
from slicewright.operators.json_syntax import SCALAR_PATTERN, STRING_PART_PATTERN

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(
    ["maxNumLen", "maxStringLen"], str((1 << 31) - 1)
)
# Spark's parsers reject 1,000 levels of nesting. All schemas here are far shallower than this limit.
_MAX_PARSE_DEPTH = 500
# Shorter input cannot hit any of the parser limits.
_MIN_REJECTED_LENGTH = 1000
# The parsers also reject longer keys, and this limit is not configurable.
_MAX_KEY_LENGTH = 50_000

_STRING_PATTERN = f'"(?:{STRING_PART_PATTERN})*+"'
_VALID_TOKENS_PATTERN = rf"\A(?:[ \t\r\n\[\]{{}},:]|{_STRING_PATTERN}|(?:{SCALAR_PATTERN})(?![^ \t\r\n,\]}}]))*+\z"
# Pushdown automaton for JSON: maps the top stack symbol and the next token to the replacement symbols.
# A symbol is an expected value (V), key (K), colon, or the rest of an array or object, from its start
# (A, O) or after a member (a, o). A quote represents any string and 0 any other scalar.
_GRAMMAR_TRANSITIONS = {
    **{'V"': "", "V0": "", "V[": "A", "V{": "O"},
    **{'A"': "a", "A0": "a", "A[": "Aa", "A{": "Oa", "A]": "", "a,": "Va", "a]": ""},
    **{'O"': ":Vo", "O}": "", "o,": "K", "o}": "", 'K"': ":Vo", "::": ""},
}

# Characters with a short escape sequence. Other control characters are written as \u00xx.
_SHORT_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def parse_strict(text: Column, schema: str) -> Column:
    """Parse with ``from_json``, with syntax extensions disabled. Type mismatches become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS | _UNLIMITED_LENGTH_OPTIONS)


def is_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type, size or depth. False for null."""
    return F.when(is_parseable(text), True).otherwise(
        (F.octet_length(text) >= _MIN_REJECTED_LENGTH) & _matches_json_grammar(text)
    )


def compact(value: Column) -> Column:
    """Minify well-formed JSON by removing whitespace outside strings."""
    minified = F.regexp_replace(value, rf"({_STRING_PATTERN})|[ \t\r\n]++", "$1")
    return F.when(value.rlike(r"[ \t\r\n]"), minified).otherwise(value)


def limit_nesting_depth(text: Column) -> Column:
    """Truncate deeply nested JSON so this module's functions can read it despite the parser depth limit.

    In the rare case that ``text`` has many brackets and Spark's parser rejects it, it is validated against
    the grammar. Well-formed input has its deepest levels removed, and malformed input becomes null.
    """
    may_exceed_depth = count_char(text, "[") + count_char(text, "{") > _MAX_PARSE_DEPTH
    truncated = F.when(_matches_json_grammar(text), _truncate_deep_nesting(text))
    return F.when(may_exceed_depth & ~is_parseable(text), truncated).otherwise(text)


def is_object(text: Column) -> Column:
    """Check whether ``limit_nesting_depth`` output is exactly one well-formed JSON object. False for null."""
    return text.rlike(r"\A[ \t\r\n]*\{") & is_parseable(text)


def within_parser_limits(text: Column, max_depth: int) -> Column:
    """Check that brackets balance within ``max_depth`` levels and ``is_parseable`` won't hit a size limit."""
    flat_pattern = nested_pattern = rf'[^\[\]{{}}"]++|{_STRING_PATTERN}'
    for _ in range(max_depth):
        nested_pattern = rf"{flat_pattern}|[\[{{](?:{nested_pattern})*+[\]}}]"
    keys_within_limit = F.when(
        F.octet_length(text) > _MAX_KEY_LENGTH, is_parseable(text)
    ).otherwise(True)
    return text.rlike(rf"\A(?:{nested_pattern})*+\z") & keys_within_limit


def quote_numbers(value: Column) -> Column:
    """Quote the numbers and empty the string values in well-formed JSON. Keys are unchanged.

    When parsed as strings, numbers keep their original formatting and can't be confused with string values.
    """
    key_pattern = rf'"((?:{STRING_PART_PATTERN})*+)"(?=[ \t\r\n]*+:)'
    return F.regexp_replace(
        value, rf"{key_pattern}|{_STRING_PATTERN}|([-\d][-+.\deE]*+)", '"$1$2"'
    )


def is_parseable(text: Column) -> Column:
    """Check whether Spark parses all of ``text`` as a single JSON value.

    The parser stops after the first value and returns partial results. To detect this, the text is wrapped
    in an array, followed by a sentinel that it can't contain. The sentinel must parse as the second item.
    """
    sentinel = F.xxhash64(text).cast("string")
    items = parse_strict(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return F.slice(items, 2, 2).eqNullSafe(F.array(sentinel))


def _matches_json_grammar(text: Column) -> Column:
    """Validate JSON like ``is_value`` without Spark's parser. Slower, but has no size or depth limits."""
    transitions = F.create_map(
        *map(F.lit, chain.from_iterable(_GRAMMAR_TRANSITIONS.items()))
    )

    def apply_transition(stack: Column, token: Column) -> Column:
        return F.concat(
            transitions[F.concat(F.left(stack, F.lit(1)), token)],
            trim_ends(stack, 1, 0),
        )

    tokens = F.regexp_replace(
        F.regexp_replace(text, _STRING_PATTERN, '"'), r"[-+.\w]++", "0"
    )
    stack = F.aggregate(
        F.split(F.translate(tokens, " \t\r\n", ""), ""), F.lit("V"), apply_transition
    )
    return F.when(text.rlike(_VALID_TOKENS_PATTERN), stack).eqNullSafe("")


def _truncate_deep_nesting(value: Column) -> Column:
    def merge_fragment(acc: Column, fragment: Column) -> Column:
        depth = acc["level"] + F.when(fragment.isin("[", "{"), 1).when(
            fragment.isin("]", "}"), -1
        ).otherwise(0)
        output = F.when(
            F.least(depth, acc["level"]) <= _MAX_PARSE_DEPTH,
            F.concat(acc["kept"], fragment),
        )
        return F.struct(
            depth.alias("level"), output.otherwise(acc["kept"]).alias("kept")
        )

    fragments = F.regexp_extract_all(
        value, F.lit(rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}"]++)++'), 0
    )
    return F.aggregate(
        fragments,
        F.struct(F.lit(0).alias("level"), F.lit("").alias("kept")),
        merge_fragment,
    )["kept"]


def json_type(value: Column) -> Column:
    """Return the type name of a JSON value, which must have no leading whitespace."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def variant_as_exact_type(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type``, such as ``BIGINT`` or ``STRING``. Null unless its type matches exactly."""
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def variant_as_double(value: Column) -> Column:
    """Cast a variant to double. Null unless it is a JSON number."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def extract_typed_fields(json_object: Column, field_types: Mapping[str, str]) -> Column:
    """Extract an object's fields into a struct with ``variant_as_exact_type``. Type mismatches become null.

    For duplicate keys, the last value is used.
    """

    def parse_as(sql_type: str) -> Column:
        return parse_strict(
            json_object, ", ".join(f"`{name}` {sql_type}" for name in field_types)
        )

    # A nested object with duplicate keys can't be parsed as a variant, so the field keeps an earlier value.
    # When there are nested objects, cross-check each value against the same field parsed as a string.
    string_fields = F.when(F.locate("{", json_object, 2) > 0, parse_as("string")).alias(
        "texts"
    )

    def extract_field(parsed: Column, name: str) -> Column:
        value = variant_as_exact_type(parsed["variants"][name], field_types[name])
        is_last = parsed["texts"].isNull() | (
            parsed["texts"][name].try_cast(field_types[name]) == value
        )
        return F.when(is_last, value).alias(name)

    parse_results = F.array(
        F.struct(parse_as("variant").alias("variants"), string_fields)
    )
    return F.transform(
        parse_results,
        lambda parsed: F.struct(*(extract_field(parsed, name) for name in field_types)),
    )[0]


def string_literal(text: Column) -> Column:
    """Serialize ``text`` as a JSON string, or as ``null`` for null input.

    Spark's writer is fast but escapes some control characters differently, so the rare strings
    that may contain one fall back to explicit replacements.
    """
    spark_json = trim_ends(F.to_json(F.array(text)), 1, 1)
    needs_fallback = (
        spark_json.contains(r"\b")
        | spark_json.contains(r"\f")
        | spark_json.contains(r"\u00")
    )
    escaped = F.aggregate(
        F.sequence(F.lit(0), F.lit(0x1F)),
        replaced(text, *_SHORT_ESCAPES.items()),
        lambda acc, code: F.replace(
            acc, F.char(code), F.format_string(r"\u%04x", code)
        ),
    )
    return F.when(needs_fallback, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        spark_json
    )


def number_literal(number: Column) -> Column:
    return F.coalesce(number.cast("string"), F.lit("null"))


def object_literal(**members: Column) -> Column:
    """Build a JSON object from serialized values in the given order, omitting members that are SQL null."""
    pairs = [F.concat(F.lit(f'"{name}":'), value) for name, value in members.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def array_literal(items: Column) -> Column:
    """Build a JSON array from serialized values that are already comma-separated."""
    return F.concat(F.lit("["), items, F.lit("]"))


def join_json_lines(json_lines: Column) -> Column:
    """Convert compact, LF-terminated JSON values into a comma-separated array body."""
    return replaced(trim_ends(json_lines, 0, 1), ("\n", ","))
