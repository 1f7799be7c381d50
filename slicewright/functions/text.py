"""String helpers for line handling, CSV fields and substring search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# A CSV field: either fully quoted with inner quotes doubled, or containing no quotes or commas.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def replaced(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def line_bytes(line: Column | str) -> Column:
    """Return the size of a line in UTF-8 bytes, plus one for its LF terminator."""
    return F.octet_length(line).cast("long") + 1


def count_char(text: Column, ascii_char: str) -> Column:
    """Count occurrences of an ASCII character. Operates on bytes, so it is safe for invalid UTF-8."""
    return (
        F.octet_length(text) - F.octet_length(replaced(text, (ascii_char, "")))
    ).cast("long")


def trim_ends(text: Column, n_leading: int, n_trailing: int) -> Column:
    """Drop ASCII characters from both ends. Slices bytes to avoid scanning long strings."""
    trimmed = F.substring(
        text.cast("binary"),
        n_leading + 1,
        F.octet_length(text) - (n_leading + n_trailing),
    )
    return trimmed.cast("string")


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and preserving any BOM."""
    return F.make_valid_utf8(content.cast("string"))


def normalize_line_endings(text: Column) -> Column:
    """Convert CR and CRLF line endings to LF, and append LF to an unterminated last line."""
    is_terminated = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.concat(
        replaced(text, ("\r\n", "\n"), ("\r", "\n")),
        F.when(is_terminated, "").otherwise("\n"),
    )


def split_lines(lf_text: Column) -> Column:
    """Split text into lines. Every line must be LF-terminated."""
    return F.slice(F.split(lf_text, "\n"), 1, count_char(lf_text, "\n").cast("int"))


def line_sizes(lf_text: Column) -> Column:
    """Return the byte size of each line, including its LF. Every line must be LF-terminated."""
    return F.transform(split_lines(lf_text), lambda line: F.octet_length(line) + 1)


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str = ""
) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by``. Use only for groups of bounded size."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.collect_list(
        F.when(text.isNotNull(), F.struct(order_by, text.alias("piece")))
    )
    return F.array_join(F.sort_array(pieces)["piece"], separator)


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check for a literal ``substring`` after Unicode lowercasing of both sides. False for null text."""
    return F.coalesce(F.lower(text).contains(substring.lower()), F.lit(False))


def split_at_commas(line: Column) -> Column:
    """Split on every comma, even inside quotes, and drop trailing empty fields. '' yields one field."""
    trimmed = F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)
    only_commas = (trimmed == "") & (line != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",")
    )


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Parse a CSV line without LF into unquoted fields. Null unless it has exactly ``n_fields`` fields."""
    record_pattern = r"\A" + ",".join([f"({_CSV_FIELD_PATTERN})"] * n_fields) + r"\z"
    lf_delimited = F.regexp_replace(
        line, record_pattern, "\n".join(f"${n + 1}" for n in range(n_fields))
    )
    unquoted = replaced(
        F.regexp_replace(lf_delimited, r'(?dm)^"(.*)"$', "$1"), ('""', '"')
    )
    return F.when(
        ~line.contains('"'),
        F.when(count_char(line, ",") == n_fields - 1, F.split(line, ",")),
    ).when(line.rlike(record_pattern), F.split(unquoted, "\n"))


def format_csv_record(*fields: Column) -> Column:
    """Format string columns as a CSV record, quoting only where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(F.lit('"'), replaced(field, ('"', '""')), F.lit('"'))
        return F.when(field.rlike('[,"\r\n]'), quoted).otherwise(
            F.coalesce(field, F.lit(""))
        )

    return F.concat_ws(",", *map(quote_if_needed, fields))
