"""Flatten the numeric values of JSON documents into rows, without requiring a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.functions.json_text import (
    is_value,
    quote_numbers,
    parse_strict,
    is_parseable,
    within_parser_limits,
)
from slicewright.operators.batches import (
    Batches,
    limit_batch_size,
    coalesce_batches,
    extend_schema,
    append_columns,
)
from slicewright.operators.json_tokens import Tokens

DEFAULT_LEVELS = 6


def flatten_json_numbers(
    rows: DataFrame, column: str, levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Replace the JSON text in ``column`` with ``path`` and ``value`` columns, one row per number.

    A path is the dot-separated sequence of keys and zero-based indexes leading to the number. For duplicate
    keys, the last value is kept. Text that isn't a single well-formed object or array produces no rows.
    No shuffle is needed, so ``rows`` may be a streaming DataFrame.

    Built-in functions explode one nesting level at a time, up to ``levels`` levels. Only documents that are
    nested deeper, or that exceed the size limits of Spark's parser, fall back to a Python scanner.
    The result doesn't depend on ``levels``.
    """
    text = F.col("text")
    documents = rows.select(
        F.struct(*rows.drop(column).columns).alias("row"),
        F.make_valid_utf8(column).alias("text"),
    )
    documents = documents.where(text.rlike(r"\A[ \t\r\n]*[\[{]"))
    within_limits = within_parser_limits(text, levels)
    native_df = _explode_levels(
        documents.where(F.when(within_limits, is_parseable(text))), levels
    )
    fallback_df = _scanned(documents.where(F.when(~within_limits, is_value(text))))
    return native_df.unionByName(fallback_df).select("row.*", "path", "value")


def _explode_levels(documents: DataFrame, levels: int) -> DataFrame:
    text = F.col("text")
    root = F.btrim(quote_numbers(text), F.lit(" \t\r\n"))
    values_df = documents.withColumns(
        {"path": F.lit(None).cast("string"), "text": root}
    )
    fields = F.when(text.startswith("{"), parse_strict(text, "map<string, string>"))
    members = _extract_members(text, F.col("fields"))
    path = F.concat_ws(".", "path", "key").alias("path")
    for _ in range(levels):
        values_df = values_df.withColumn("fields", fields).select(
            "row", "path", F.inline(members).alias("key", "text")
        )
        values_df = values_df.select("row", path, "text")
    # The only non-numeric values left are booleans and blanked-out strings.
    return values_df.where(~text.isin("", "true", "false")).select(
        "row", "path", text.cast("double").alias("value")
    )


def _extract_members(text: Column, fields: Column) -> Column:
    """Return the ``key`` and ``value`` of each object or array member. A scalar yields one member with a null key."""

    def make_member(value: Column, key: Column) -> Column:
        return F.struct(key.cast("string").alias("key"), value.alias("value"))

    return (
        F.when(fields.isNotNull(), _deduplicate_keys(fields))
        .when(
            text.startswith("["),
            F.transform(parse_strict(text, "array<string>"), make_member),
        )
        .otherwise(F.array(make_member(text, F.lit(None))))
    )


def _deduplicate_keys(fields: Column) -> Column:
    """Return the last entry for each key of a parsed object, since parsing preserves duplicate keys."""
    entries = F.map_entries(fields)
    indexed_entries = F.sort_array(
        F.transform(
            entries, lambda entry, i: F.struct(entry["key"], i, entry.alias("entry"))
        )
    )
    sorted_entries = indexed_entries["entry"]
    next_entries = F.slice(sorted_entries, 2, F.size(fields))
    last_per_key = F.zip_with(
        sorted_entries,
        next_entries,
        lambda entry, next_entry: F.when(
            ~entry["key"].eqNullSafe(next_entry["key"]), entry
        ),
    )
    has_unique_keys = F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields)
    return F.when(has_unique_keys, entries).otherwise(F.array_compact(last_per_key))


def _scanned(documents: DataFrame) -> DataFrame:
    def extract_numbers(batches: Batches) -> Batches:
        for batch in limit_batch_size(batches, "text"):
            for row_indices, paths, values in Tokens.of(batch["text"]).numbers():
                yield append_columns(
                    batch.drop_columns("text").take(row_indices),
                    {"path": paths, "value": values},
                )

    schema = extend_schema(documents.drop("text"), "path string, value double")
    return documents.mapInArrow(
        lambda batches: coalesce_batches(extract_numbers(batches)), schema
    )
