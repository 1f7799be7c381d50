"""Memory pools, buffer pools, garbage collection and heap growth, from stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.clock import HOUR_MS, floor_to_multiple
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.plans.metrics.readings import (
    null_if_negative,
    select_distinct_readings,
)
from slicewright.sources.tables import read_table


def _explode_section(
    snapshots: DataFrame, array_col: str, index_col: str, **columns
) -> DataFrame:
    """Explode ``array_col`` into one row per non-null ``element``, with its position in ``index_col``."""
    readings = select_distinct_readings(snapshots, elements=F.col(array_col), **columns)
    exploded = readings.select(
        "*", F.posexplode("elements").alias(index_col, "element")
    ).drop("elements")
    return exploded.where(F.col("element").isNotNull())


def flatten_memory_pools(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and memory pool. ``max_bytes`` is null for an unlimited pool."""
    used = F.col("element.usage.used")
    limit = F.col("element.usage.max")
    return _explode_section(snapshots, "memory_pools", "pool_no").select(
        "snapshot_id",
        "pool_no",
        "node_id",
        "epoch_ms",
        F.col("element.name").alias("pool_name"),
        F.col("element.type").alias("pool_type"),
        used.alias("used_bytes"),
        F.col("element.usage.committed").alias("committed_bytes"),
        null_if_negative(limit).alias("max_bytes"),
        F.col("element.peak_usage.used").alias("peak_bytes"),
        F.col("element.collection_usage.used").alias("after_gc_bytes"),
        F.when(limit > 0, used / limit).alias("used_share"),
    )


def flatten_buffer_pools(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and buffer pool. ``used_bytes`` is null if it is unknown."""
    return _explode_section(snapshots, "buffer_pools", "pool_no").select(
        "snapshot_id",
        "pool_no",
        "node_id",
        "epoch_ms",
        F.col("element.name").alias("pool_name"),
        F.col("element.count").alias("n_buffers"),
        null_if_negative(F.col("element.memory_used")).alias("used_bytes"),
        F.col("element.total_capacity").alias("capacity_bytes"),
    )


def flatten_collectors(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, collector and managed pool. ``name_no`` is -1 for a collector with no pools."""
    pool_columns = {
        "names": F.col("memory_pools.name"),
        "used": F.col("memory_pools.usage.used"),
    }
    managed_pools = F.posexplode_outer("element.memory_pool_names").alias(
        "name_no", "pool_name"
    )
    pool_index = (F.array_position("names", F.col("pool_name")) - 1).cast("int")
    return (
        _explode_section(snapshots, "gc", "gc_no", **pool_columns)
        .select("*", managed_pools)
        .select(
            "snapshot_id",
            "gc_no",
            F.coalesce("name_no", F.lit(-1)).alias("name_no"),
            F.col("element.name").alias("collector"),
            "element.collection_count",
            "element.collection_time",
            "pool_name",
            F.get("used", pool_index).alias("pool_used"),
        )
    )


def aggregate_hourly_gc(snapshots: DataFrame) -> DataFrame:
    """Convert cumulative GC counters into deltas and sum them per node, collector and hour.

    The delta between two readings is assigned to the hour of the later one. Deltas never span a
    restart, and are dropped if either counter decreases.
    """
    counters = (
        _explode_section(snapshots, "gc", "gc_no", start_ms=F.col("runtime.start_time"))
        .select(
            "node_id",
            "start_ms",
            F.col("element.name").alias("collector"),
            "epoch_ms",
            "snapshot_id",
            "gc_no",
            null_if_negative(F.col("element.collection_count")).alias("count"),
            null_if_negative(F.col("element.collection_time")).alias("time"),
        )
        .dropna()
    )
    partition_keys = ["node_id", "start_ms", "collector"]
    sort_keys = ["epoch_ms", "snapshot_id", "gc_no"]
    count_delta, time_delta, interval_ms = (
        F.col(c) - F.col("previous")[c] for c in ("count", "time", "epoch_ms")
    )
    return (
        Sequences.of(
            counters,
            partition_keys,
            sort_keys,
            within=snapshots.select("node_id", F.explode("gc.name")),
        )
        .with_previous("previous", "count", "time")
        .where((count_delta >= 0) & (time_delta >= 0))
        .groupBy(
            "node_id",
            "collector",
            floor_to_multiple("epoch_ms", HOUR_MS).alias("hour_ms"),
        )
        .agg(
            F.sum(count_delta).alias("n_collections"),
            F.sum(time_delta).alias("gc_ms"),
            F.sum(interval_ms).alias("covered_ms"),
            F.try_divide(F.sum(time_delta), F.sum(interval_ms)).alias("gc_share"),
        )
    )


def fit_heap_trends(snapshots: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Fit a linear regression of heap usage on time for each process run, and extrapolate 24 hours ahead."""
    run_keys = ["node_id", "start_ms"]
    heap_readings = select_distinct_readings(
        snapshots,
        start_ms=F.col("runtime.start_time"),
        used=null_if_negative(F.col("memory.heap.used")),
    ).dropna()
    runs = (
        heap_readings.groupBy(run_keys)
        .agg(
            F.count_distinct("epoch_ms").alias("n_times"),
            F.max("epoch_ms").alias("last_ms"),
        )
        .where(F.col("n_times") >= min_timestamps)
    )
    # Use hours relative to the run's last snapshot: small values keep the fit numerically stable.
    hours = (F.col("epoch_ms") - F.col("last_ms")) / HOUR_MS
    slope = F.regr_slope("used", hours)
    intercept = F.regr_intercept("used", hours)
    return (
        lookup(heap_readings, runs, run_keys, how="inner")
        .groupBy(run_keys)
        .agg(
            F.count("*").alias("n_snapshots"),
            slope.alias("bytes_per_hour"),
            intercept.alias("fitted_last"),
            (intercept + slope * 24).alias("fitted_next_day"),
        )
    )


def memory_pool_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the memory pools of all snapshots, with current, peak and post-GC usage."""
    return flatten_memory_pools(read_table(spark, tables, "metric_snapshots"))


def buffer_pool_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the direct and mapped buffer pools of all snapshots."""
    return flatten_buffer_pools(read_table(spark, tables, "metric_snapshots"))


def gc_pool_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the garbage collectors of all snapshots, with the usage of each pool they manage."""
    return flatten_collectors(read_table(spark, tables, "metric_snapshots"))


def gc_activity_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Return GC counts and pause time per node, collector and hour."""
    return aggregate_hourly_gc(read_table(spark, tables, "metric_snapshots"))


def heap_growth_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return the heap usage trend of each process run, for detecting memory leaks."""
    return fit_heap_trends(read_table(spark, tables, "metric_snapshots"))
