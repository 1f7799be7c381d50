"""Document keys and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.operators.lookup import lookup

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
DOC_KEY = ["doc_id", "text_key"]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def select_keyed_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``DOC_KEY``, ``extra_columns`` and ``text``, replacing null text with an empty string."""
    return docs.select(*key_columns(), *extra_columns, text_or_empty())


def left_join_results(
    docs: DataFrame, results: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Left join ``results`` to ``docs``, nesting the original columns in the ``row`` struct.

    ``results`` must have at most one row per ``DOC_KEY`` and ``extra_keys``. If its measured size is
    small, the texts are not shuffled.
    """
    extra_columns = [column.alias(name) for name, column in extra_keys.items()]
    keyed_docs = docs.select(*key_columns(), *extra_columns, F.struct("*").alias("row"))
    return lookup(keyed_docs, results, [*DOC_KEY, *extra_keys])


def exclude_rejected(
    docs: DataFrame, rejected: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the rows of ``docs`` with no matching key in ``rejected`` (an anti join)."""
    rejected_keys = (
        rejected.select(*DOC_KEY, *extra_keys)
        .distinct()
        .withColumn("rejected", F.lit(True))
    )
    return (
        left_join_results(docs, rejected_keys, **extra_keys)
        .where(F.col("rejected").isNull())
        .select("row.*")
    )
