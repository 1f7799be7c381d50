"""Thread states and lock waits, from thread dumps and from stored snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.clock import HOUR_MS, floor_to_multiple
from slicewright.operators.chains import resolve_chain_roots
from slicewright.plans.metrics.readings import (
    MAX_BLOCKED_THREADS,
    blocked_thread_count,
    select_distinct_readings,
)
from slicewright.sources.tables import read_table

DUMP_KEY = ["node_id", "epoch_ms"]


def count_states(samples: DataFrame) -> DataFrame:
    """Count threads per dump and state. ``thread_count`` includes threads with a null state."""
    return (
        samples.groupBy(*DUMP_KEY, "thread_state")
        .agg(F.count("*").alias("n_threads"))
        .withColumn(
            "thread_count", F.sum("n_threads").over(Window.partitionBy(DUMP_KEY))
        )
        .where(F.col("thread_state").isNotNull())
    )


def summarize_dumps(samples: DataFrame) -> DataFrame:
    """Return one row per dump with ``thread_count`` and a ``states`` map, in the snapshot format."""
    entry = F.when(F.isnotnull("thread_state"), F.struct("thread_state", "count"))
    states = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    counts = samples.groupBy(*DUMP_KEY, "thread_state").count()
    return counts.groupBy(DUMP_KEY).agg(
        F.sum("count").alias("thread_count"), states.alias("states")
    )


def trace_lock_waits(samples: DataFrame) -> DataFrame:
    """Trace each waiting thread to its root blocker or to the deadlock that blocks it."""
    wait_edges = samples.where(F.col("lock_owner_id").isNotNull()).withColumnsRenamed(
        {"thread_id": "node", "lock_owner_id": "target"}
    )
    outcome = (
        F.when(~F.col("cyclic"), "waiting")
        .when(F.col("depth") == 0, "deadlocked")
        .otherwise("behind_deadlock")
    )
    return resolve_chain_roots(wait_edges, DUMP_KEY).select(
        *DUMP_KEY,
        F.col("node").alias("thread_id"),
        outcome.alias("outcome"),
        F.col("root").alias("root_thread_id"),
        "depth",
    )


def alert_on_blocked(
    snapshots: DataFrame, max_blocked: int = MAX_BLOCKED_THREADS
) -> DataFrame:
    """Return a warning for each snapshot with more than ``max_blocked`` blocked threads."""
    return select_distinct_readings(
        snapshots.where(blocked_thread_count() > max_blocked),
        blocked=blocked_thread_count(),
        thread_count=F.col("threads.thread_count").cast("long"),
        level=F.lit("WARN"),
    )


def aggregate_hourly_states(snapshots: DataFrame) -> DataFrame:
    """Compute mean and peak thread counts per node, hour and state. A state missing from a snapshot counts as 0."""
    group_keys = ["node_id", "hour_ms"]
    states = F.map_entries("threads.states")
    # Append a sentinel entry with a null state so the same aggregation also counts the snapshots.
    entries = F.inline(
        F.array_append("states", F.lit(None).cast("struct<key string, value int>"))
    )
    n_snapshots = F.sum(F.when(F.isnull("thread_state"), F.col("n"))).over(
        Window.partitionBy(group_keys)
    )
    return (
        select_distinct_readings(
            snapshots.where(F.isnotnull("threads.states")), states=F.sort_array(states)
        )
        .select(
            "node_id", floor_to_multiple("epoch_ms", HOUR_MS).alias("hour_ms"), entries
        )
        .groupBy(*group_keys, F.col("key").alias("thread_state"))
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
        .withColumn("n_snapshots", n_snapshots)
        .where(F.col("peak").isNotNull())
        .select(
            *group_keys,
            "thread_state",
            "n_snapshots",
            (F.col("total") / F.col("n_snapshots")).alias("mean_threads"),
            F.col("peak").cast("long").alias("max_threads"),
        )
    )


def thread_state_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the threads in each dump by state."""
    return count_states(read_table(spark, tables, "thread_samples"))


def lock_wait_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deadlocks in all dumps and the root blocker of every other waiting thread."""
    return trace_lock_waits(read_table(spark, tables, "thread_samples"))


def blocked_thread_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return a warning for each snapshot with more than five blocked threads."""
    return alert_on_blocked(read_table(spark, tables, "metric_snapshots"))


def thread_state_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean and peak thread counts per node, hour and state."""
    return aggregate_hourly_states(read_table(spark, tables, "metric_snapshots"))
