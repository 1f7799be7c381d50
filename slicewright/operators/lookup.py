"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from slicewright.scratch import checkpoint, measured
from slicewright.session import (
    get_broadcast_threshold,
    get_segment_bytes,
    segment_rows,
    task_count,
)

# Caps the broadcast list of salted keys. Any other key accounts for under 0.01% of the load and joins unsalted.
_MAX_SALTED_KEYS = 10_000
# Split an average task's load across this many salts, so that hash collisions don't cause skew.
_SALTS_PER_TASK = 8


class SizedTable(NamedTuple):
    """A DataFrame that is cheap to re-read, with an upper bound on its size in bytes."""

    rows: DataFrame
    n_bytes: int

    def named(self, *columns: str) -> Self:
        return self._replace(rows=self.rows.toDF(*columns))

    def select(self, *columns: Column | str) -> Self:
        """Select columns, keeping the size bound. The projection must not make rows larger."""
        return self._replace(rows=self.rows.select(*columns))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` in bytes."""
    size = F.lit(8 * (len(df.columns) + 2)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size += F.zeroifnull(F.array_size(field.name)).cast("long") * 8
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size


def materialize_with_size(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedTable:
    """Materialize ``df`` and estimate its size once, for reuse across lookups."""
    df, metrics = measured(df, materialize, n_bytes=F.sum(estimate_row_bytes(df)))
    return SizedTable(df, metrics["n_bytes"] or 0)


def materialize_sized_views(df: DataFrame, *views: Sequence[str]) -> list[SizedTable]:
    """Materialize ``df`` once and return a projection for each view, sized by its own columns only."""
    size_exprs = {
        f"view_{i}": F.sum(estimate_row_bytes(df.select(*view)))
        for i, view in enumerate(views)
    }
    df, metrics = measured(df, **size_exprs)
    return [
        SizedTable(df.select(*view), metrics[name] or 0)
        for name, view in zip(size_exprs, views)
    ]


def lookup(
    df: DataFrame, table: DataFrame | SizedTable, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to the lookup ``table`` with a null-safe, many-to-one join.

    A table that isn't a ``SizedTable`` is materialized and sized first. A small table is broadcast to avoid
    shuffling ``df``. Otherwise, keys that are skewed by row count or by joined size in bytes are salted.
    """
    table, n_bytes = (
        table if isinstance(table, SizedTable) else materialize_with_size(table)
    )
    df = df.withColumn("_key", F.struct(*on))
    table = table.withColumn("_key", F.struct(*on)).drop(*on)
    if n_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(table), "_key", how).drop("_key")
    return _salted_join(df, table, how).drop("_key")


def _salted_join(df: DataFrame, table: DataFrame, how: str) -> DataFrame:
    spark = df.sparkSession
    key_hash = F.xxhash64("_key").alias("_hash")
    row_counts_df = df.select(
        key_hash, F.lit(1).alias("n_rows"), F.lit(0).alias("n_bytes")
    )
    row_sizes_df = table.select(
        key_hash, F.lit(0), estimate_row_bytes(table.drop("_key"))
    )
    n_rows = F.sum("n_rows")
    # A key's load is the number of segments that its joined rows fill.
    load = F.greatest(
        n_rows / segment_rows(spark),
        n_rows / get_segment_bytes(spark) * F.max("n_bytes"),
    )
    key_loads_df, metrics = measured(
        row_counts_df.union(row_sizes_df)
        .groupBy("_hash")
        .agg(load.alias("load"), n_rows.alias("n_rows")),
        lambda keys_df: checkpoint(keys_df.where(F.col("n_rows") > 1)),
        total=F.sum("load"),
    )
    n_tasks = task_count(spark, (metrics["total"] or 0) * get_segment_bytes(spark))
    load_per_salt = (metrics["total"] or 1) / (n_tasks * _SALTS_PER_TASK)
    n_salts = F.least(F.ceil(F.col("load") / load_per_salt), "n_rows").alias("_salts")
    hot_keys_df, metrics = measured(
        key_loads_df.where(n_salts > 1)
        .orderBy(F.desc("load"))
        .limit(_MAX_SALTED_KEYS)
        .select("_hash", n_salts),
        n_keys=F.count("*"),
    )
    if not metrics["n_keys"]:
        return df.join(table.hint("merge"), "_key", how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = side_df.select("*", key_hash).join(
            F.broadcast(hot_keys_df), "_hash", "left"
        )
        return (
            tagged_df.withColumn("_salt", salt)
            .drop("_hash", "_salts")
            .repartition(n_tasks, "_key", "_salt")
        )

    # Hashing the input partition ID also spreads duplicate rows, and is deterministic across task retries.
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salts_per_key = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_columns), salts_per_key)
    )
    replicated_df = with_salt(table, F.explode(F.sequence(F.lit(0), salts_per_key - 1)))
    return salted_df.join(replicated_df.hint("merge"), ["_key", "_salt"], how).drop(
        "_salt"
    )
