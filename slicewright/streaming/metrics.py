"""Streaming jobs for metrics polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slicewright.plans.metrics.polls import blocked_warnings, build_cpu_health_entries
from slicewright.scratch import scratch_folder
from slicewright.sources.tables import stream_table
from slicewright.streaming.deliveries import deduplicate_stream
from slicewright.streaming.runner import append_to_table, read_appended


def log_cpu_health(
    polls: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append one health log entry per CPU poll."""
    return append_to_table(
        deduplicate_stream(build_cpu_health_entries(polls), "poll_id"), target, interval
    )


def log_blocked_thread_warnings(
    polls: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append one warning per poll that exceeds the blocked-thread threshold."""
    return append_to_table(
        deduplicate_stream(blocked_warnings(polls), "poll_id"), target, interval
    )


def stream_cpu_health_log(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the polls into a health log, and return the log."""
    target = scratch_folder(spark, "cpu-health")
    log_cpu_health(
        stream_table(spark, tables, "metric_polls"), target
    ).awaitTermination()
    return read_appended(spark, target)


def stream_blocked_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the polls into a table of blocked-thread warnings, and return the table."""
    target = scratch_folder(spark, "blocked-warnings")
    log_blocked_thread_warnings(
        stream_table(spark, tables, "metric_polls"), target
    ).awaitTermination()
    return read_appended(spark, target)
