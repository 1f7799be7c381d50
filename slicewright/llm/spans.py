"""Helpers for removing *spans* (sorted, non-overlapping ``begin, end`` byte ranges) from text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(data: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``data`` via a lambda variable, so Spark doesn't copy a binary column on every reference."""
    return F.transform(F.array(data), lambda value: func(value))[0]


def outside(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` with ``spans`` removed, or null if ``spans`` is null."""

    def remove_spans(value: Column) -> Column:
        def slice_bytes(begin: Column, end: Column) -> Column:
            return F.substring(
                value, (begin + 1).cast("int"), (end - begin).cast("int")
            ).cast("string")

        begins = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["begin"], F.array(F.octet_length(value)))
        return F.array_join(F.zip_with(begins, ends, slice_bytes), "").cast("binary")

    return bind_once(data, remove_spans)


def replace_text(df: DataFrame, cleaned_text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text`` with ``cleaned_text`` where ``spans`` is not null.

    Updates ``n_chars`` if present and drops documents left empty or with only whitespace.
    """
    df, row_schema, cleaned_text = (
        df.withColumn("left", cleaned_text),
        df.schema["row"].dataType,
        F.col("left"),
    )
    row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length(cleaned_text).cast(row_schema["n_chars"].dataType),
                "row.n_chars",
            ),
        )
    return (
        df.where(F.col("spans").isNull() | cleaned_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
