"""Node health over time: restarts, incidents, anomalies and logged errors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.clock import HOUR_MS, floor_to_multiple
from slicewright.functions.log_text import is_error
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.plans.metrics.readings import (
    MAX_BLOCKED_THREADS,
    blocked_thread_count,
    cpu_load,
    heap_usage_ratio,
    null_if_negative,
    select_distinct_readings,
)
from slicewright.sources.tables import read_table


def _select_distinct_errors(entries: DataFrame) -> DataFrame:
    return (
        entries.where(is_error(F.col("level")))
        .select("entry_id", "node_id", "epoch_ms")
        .distinct()
    )


def reconstruct_runs(snapshots: DataFrame, max_gap_ms: int = 90_000) -> DataFrame:
    """Return one row per process run, with its polling gaps and the time since the previous run last reported.

    Snapshots are pre-aggregated into time buckets of ``max_gap_ms``, since no gap fits within one bucket.
    """
    run_keys = ["node_id", "start_ms"]
    buckets = (
        select_distinct_readings(snapshots, start_ms=F.col("runtime.start_time"))
        .dropna()
        .groupBy(*run_keys, floor_to_multiple("epoch_ms", max_gap_ms).alias("slot"))
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("epoch_ms").alias("first_ms"),
            F.max("epoch_ms").alias("last_ms"),
        )
    )
    node_sequences = Sequences.of(
        buckets, ["node_id"], ["start_ms", "slot"], within=snapshots
    )
    node_sequences = node_sequences.then(
        node_sequences.with_previous("previous", "last_ms")
    )
    is_restart = F.col("start_ms") != F.col("previous.start_ms")
    previous_ms = F.col("previous.last_ms")
    return (
        node_sequences.sums_before(earlier_restarts=is_restart.cast("int"))
        .groupBy(run_keys)
        .agg(
            (F.min("earlier_restarts") + F.count_if(is_restart)).alias("run_no"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.count_if(
                ~is_restart & (F.col("first_ms") - previous_ms > max_gap_ms)
            ).alias("n_gaps"),
            F.max(F.when(is_restart, F.col("start_ms") - previous_ms)).alias(
                "silent_ms"
            ),
        )
    )


def attach_last_snapshot(
    entries: DataFrame, snapshots: DataFrame, max_age_ms: int = 120_000
) -> DataFrame:
    """As-of join each error to its node's latest snapshot, if that is at most ``max_age_ms`` old.

    Uses time buckets of ``max_age_ms``, replicating each snapshot into its own bucket and the next.
    Both sides are first deduplicated to one row per node and millisecond, which bounds the bucket size.
    """
    join_keys = ["node_id", "epoch_ms"]
    errors = _select_distinct_errors(entries)
    state = F.struct(
        F.col("epoch_ms").alias("taken_ms"),
        "snapshot_id",
        F.col("memory.heap.used").alias("heap_used"),
        null_if_negative(F.col("cpu.process_cpu_load")).alias("process_cpu_load"),
        blocked_thread_count().alias("blocked"),
    )
    bucket = floor_to_multiple("epoch_ms", max_age_ms)
    bucketed_snapshots = (
        snapshots.select(*join_keys, state.alias("state"))
        .groupBy(join_keys)
        .agg(F.max("state").alias("state"))
        .withColumn("slot", F.explode(F.array(bucket, bucket + max_age_ms)))
    )
    bucketed_errors = errors.select(join_keys).distinct().withColumn("slot", bucket)
    bucket_window = Window.partitionBy("node_id", "slot").orderBy("epoch_ms")
    age_ms = F.col("epoch_ms") - F.col("latest.taken_ms")
    matched = (
        bucketed_snapshots.unionByName(bucketed_errors, allowMissingColumns=True)
        .withColumn("latest", F.max("state").over(bucket_window))
        .where(F.col("state").isNull() & (age_ms <= max_age_ms))
        .select(
            *join_keys,
            "latest.snapshot_id",
            age_ms.alias("age_ms"),
            "latest.heap_used",
            "latest.process_cpu_load",
            "latest.blocked",
        )
    )
    return lookup(errors, matched, join_keys)


def find_blocked_episodes(
    snapshots: DataFrame, entries: DataFrame, max_blocked: int = MAX_BLOCKED_THREADS
) -> DataFrame:
    """Merge a node's consecutive alerts into episodes and count the errors logged until each cleared.

    To avoid a range join, snapshots and errors are unioned into one timeline and errors are counted
    as a difference of running totals. Both bounds are inclusive, so each millisecond with errors
    appears twice: once before and once after the snapshots with the same timestamp.
    """
    snapshot_events = select_distinct_readings(
        snapshots, phase=F.lit(1), blocked=blocked_thread_count()
    )
    error_events = (
        _select_distinct_errors(entries)
        .groupBy("node_id", "epoch_ms")
        .count()
        .withColumn("phase", F.explode(F.lit([0, 2])))
    )
    timeline = Sequences.of(
        snapshot_events.unionByName(error_events, allowMissingColumns=True),
        ["node_id"],
        ["epoch_ms", "phase", "snapshot_id"],
    )
    phase = F.col("phase")
    is_healthy = F.col("blocked") <= max_blocked

    def null_unless_alerting(name: str) -> Column:
        return F.when(~is_healthy, F.col(name))

    # Each group holds the alerts since the last healthy snapshot, plus the healthy one that clears them.
    return (
        timeline.sums_before(
            n_calm=is_healthy.cast("int"),
            errors_through=F.when(phase == 0, F.col("count")),
            errors_before=F.when(phase == 2, F.col("count")),
        )
        .where(phase == 1)
        .groupBy("node_id", "n_calm")
        .agg(
            F.min_by("snapshot_id", F.struct("epoch_ms", "snapshot_id")).alias(
                "first_snapshot_id"
            ),
            F.min("epoch_ms").alias("start_ms"),
            F.max(null_unless_alerting("epoch_ms")).alias("end_ms"),
            F.max(F.when(is_healthy, F.col("epoch_ms"))).alias("cleared_ms"),
            F.count(null_unless_alerting("snapshot_id")).alias("n_snapshots"),
            F.max("blocked").alias("max_blocked"),
            (F.max("errors_through") - F.min("errors_before")).alias("n_errors"),
        )
        .where(F.col("n_snapshots") > 0)
        .select(
            "first_snapshot_id",
            "node_id",
            "start_ms",
            "end_ms",
            "cleared_ms",
            "n_snapshots",
            "max_blocked",
            "n_errors",
        )
    )


def aggregate_hourly_health(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate health metrics for each node and hour that has a snapshot or a log entry."""
    group_keys = ["node_id", floor_to_multiple("epoch_ms", HOUR_MS).alias("hour_ms")]
    buffer_bytes = F.aggregate(
        F.filter("buffer_pools.memory_used", lambda used: used >= 0),
        F.lit(None).cast("long"),
        lambda total, used: F.coalesce(total + used, used),
    )
    metrics = {"cpu": cpu_load(), "heap": heap_usage_ratio(), "buffers": buffer_bytes}
    snapshot_stats = (
        select_distinct_readings(snapshots, **metrics, blocked=blocked_thread_count())
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_snapshots"),
            F.avg("cpu").alias("mean_cpu_load"),
            F.max("heap").alias("max_heap_share"),
            F.max("buffers").alias("max_buffer_bytes"),
            F.count_if(F.col("blocked") > MAX_BLOCKED_THREADS).alias("n_alerts"),
        )
    )
    log_counts = (
        entries.select(
            "entry_id", *group_keys, is_error(F.col("level")).alias("is_error")
        )
        .distinct()
        .groupBy("node_id", "hour_ms")
        .agg(F.count("*").alias("n_entries"), F.count_if("is_error").alias("n_errors"))
    )
    joined = snapshot_stats.join(log_counts, ["node_id", "hour_ms"], "full")
    return joined.fillna(0, ["n_snapshots", "n_alerts", "n_entries", "n_errors"])


def score_anomalies(snapshots: DataFrame, threshold: float = 3) -> DataFrame:
    """Score each snapshot by the largest absolute z-score of its metrics, relative to its node's baseline."""
    features = {
        "cpu": cpu_load(),
        "heap": null_if_negative(F.col("memory.heap.used")),
        "threads": null_if_negative(F.col("threads.thread_count")),
    }
    readings = select_distinct_readings(snapshots, **features)
    baselines = readings.groupBy("node_id").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in features),
        *(
            F.when(F.max(n) > F.min(n), F.stddev_pop(n)).alias(f"{n}_spread")
            for n in features
        ),
    )
    score = F.greatest(
        *(
            F.try_divide(F.abs(F.col(n) - F.col(f"{n}_mean")), f"{n}_spread")
            for n in features
        )
    )
    return lookup(readings, baselines, ["node_id"]).select(
        "snapshot_id",
        "node_id",
        score.alias("score"),
        F.coalesce(F.round(score, 6) > threshold, F.lit(False)).alias("unusual"),
    )


def _read_snapshots_and_entries(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "metric_snapshots"), read_table(
        spark, tables, "log_entries"
    )


def process_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's process runs, with the number of polling gaps in each."""
    return reconstruct_runs(read_table(spark, tables, "metric_snapshots"))


def errors_with_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Join each logged error to its node's latest snapshot from the preceding two minutes."""
    snapshots, entries = _read_snapshots_and_entries(spark, tables)
    return attach_last_snapshot(entries, snapshots)


def blocked_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return all blocked-thread episodes, with the number of errors logged during each."""
    return find_blocked_episodes(*_read_snapshots_and_entries(spark, tables))


def node_health_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Return CPU, memory, buffer, thread and log metrics per node and hour."""
    return aggregate_hourly_health(*_read_snapshots_and_entries(spark, tables))


def metric_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each snapshot's deviation from its node's baseline CPU load, heap usage and thread count."""
    return score_anomalies(read_table(spark, tables, "metric_snapshots"))
