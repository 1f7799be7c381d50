"""Shared helpers for extracting metrics from stored snapshots. In a snapshot, -1 means unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alert threshold: a node is unhealthy when its blocked thread count exceeds this value.
MAX_BLOCKED_THREADS = 5


def select_distinct_readings(snapshots: DataFrame, **columns: Column) -> DataFrame:
    """Select ``snapshot_id, node_id, epoch_ms`` and ``columns``, with one row per snapshot.

    Deduplication runs after the projection, so only the required nested fields are read and shuffled.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return snapshots.select(
        "snapshot_id", "node_id", "epoch_ms", *aliased_columns
    ).distinct()


def null_if_negative(value: Column) -> Column:
    return F.when(value >= 0, value)


def blocked_thread_count() -> Column:
    return F.zeroifnull(F.col("threads.states")["BLOCKED"]).cast("long")


def cpu_load() -> Column:
    load = F.col("cpu.process_cpu_load")
    return F.when(load.between(0, 1), load)


def heap_usage_ratio() -> Column:
    return F.when(
        F.col("memory.heap.max") > 0,
        F.col("memory.heap.used") / F.col("memory.heap.max"),
    )
