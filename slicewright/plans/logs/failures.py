"""Failure analysis of log entries across all nodes: root causes and error bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewright.functions.clock import MINUTE_MS, floor_to_multiple
from slicewright.functions.log_text import is_error
from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.scratch import checkpoint
from slicewright.sources.tables import read_table

_CAUSED_BY = "\nCaused by: "


def rank_root_causes(entries: DataFrame) -> DataFrame:
    """Rank the innermost exception classes of stack traces by frequency. Ties share a rank (``place``)."""
    trace = F.concat(F.lit("\n"), "exception")
    is_wrapped = trace.contains(_CAUSED_BY)
    cause = F.when(is_wrapped, F.substring_index(trace, _CAUSED_BY, -1)).otherwise(
        F.col("exception")
    )
    root_class = F.btrim(
        F.regexp_extract(cause, r"\A[^:\n]*", 0), F.lit(" \t\r")
    ).alias("root_class")
    class_stats = checkpoint(
        entries.where(F.col("exception") != "")
        .select(
            "entry_id",
            "node_id",
            "epoch_ms",
            root_class,
            is_wrapped.alias("is_wrapped"),
        )
        .distinct()
        .groupBy("root_class")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if("is_wrapped").alias("n_wrapped"),
            F.count_distinct("node_id").alias("n_nodes"),
            F.min("epoch_ms").alias("first_ms"),
            F.max("epoch_ms").alias("last_ms"),
        )
    )
    # Rank only the distinct counts to keep the global window small: n entries yield at most sqrt(2n) of them.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("n_entries")))
    counts = class_stats.groupBy("n_entries").count()
    ranks = counts.select(
        "n_entries", (cumulative_count - F.col("count") + 1).alias("place")
    )
    return lookup(class_stats, ranks, ["n_entries"])


def find_error_bursts(
    entries: DataFrame, max_gap_ms: int = MINUTE_MS, min_errors: int = 5
) -> DataFrame:
    """Find each node's bursts of at least ``min_errors`` errors with gaps of at most ``max_gap_ms``.

    All errors in a time bucket of that width belong to the same burst, so errors are first
    aggregated into buckets and only the buckets are sorted.
    """
    bucket_keys = ["node_id", "slot"]
    errors = entries.where(is_error(F.col("level"))).withColumn(
        "slot", floor_to_multiple("epoch_ms", max_gap_ms)
    )
    bucket_bounds = errors.groupBy(bucket_keys).agg(
        F.min("epoch_ms").alias("earliest"), F.max("epoch_ms").alias("latest")
    )

    node_buckets = Sequences.of(bucket_bounds, ["node_id"], ["slot"], within=errors)
    node_buckets = node_buckets.then(
        node_buckets.before(previous_ms=(F.max, F.col("latest")))
    )
    continues_burst = F.col("earliest") - F.col("previous_ms") <= max_gap_ms
    new_burst_start = F.when(continues_burst, None).otherwise(F.col("earliest"))
    burst_starts = node_buckets.before(earlier_start=(F.max, new_burst_start)).select(
        *bucket_keys, F.coalesce(new_burst_start, "earlier_start").alias("start_ms")
    )

    logger_stats = (
        errors.select(*bucket_keys, "epoch_ms", "entry_id", "logger", "message")
        .distinct()
        .groupBy(*bucket_keys, "logger")
        .agg(
            F.count("*").alias("n_errors"),
            F.min(F.struct("epoch_ms", "entry_id", "message")).alias("first"),
            F.max("epoch_ms").alias("end_ms"),
        )
    )
    return (
        lookup(logger_stats, burst_starts, bucket_keys)
        .groupBy("node_id", "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("n_errors").alias("n_errors"),
            F.count_distinct("logger").alias("n_loggers"),
            F.min("first")["message"].alias("first_message"),
        )
        .where(F.col("n_errors") >= min_errors)
    )


def exception_root_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the root causes of all stack traces, with the node count and time range of each."""
    return rank_root_causes(read_table(spark, tables, "log_entries"))


def error_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Find each node's bursts of five or more errors with gaps of at most one minute."""
    return find_error_bursts(read_table(spark, tables, "log_entries"))
