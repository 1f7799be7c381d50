"""Streaming jobs for log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicewright.functions.clock import MINUTE_MS, floor_to_multiple
from slicewright.plans.logs.entries import BUFFER_CAPACITY, retain_latest
from slicewright.scratch import scratch_folder
from slicewright.sinks.batches import MergedTable
from slicewright.sinks.buckets import BucketedTable
from slicewright.sources.tables import stream_table
from slicewright.streaming.deliveries import deduplicate_stream
from slicewright.streaming.runner import for_each_batch, publish_batches

_COUNT_KEY = ["node_id", "period_ms", "level"]
_COUNTS_SCHEMA = "node_id bigint, period_ms bigint, level string, n_entries bigint, n_exceptions bigint"


def maintain_buffers(
    entries: DataFrame,
    target: str,
    capacity: int = BUFFER_CAPACITY,
    interval: str | None = None,
    n_buckets: int = 1024,
) -> StreamingQuery:
    """Maintain each node's latest ``capacity`` entries in a table, readable with ``read_buffers`` after every batch.

    That table is the only state. A duplicate entry is either still in it or too old to be retained, so seen
    IDs don't need tracking. Nodes are bucketed into ``n_buckets``, fixed on the first run, and each batch reads
    and rewrites only the buckets that contain its nodes.
    """
    table = BucketedTable(entries.sparkSession, target)

    def get_latest_entries(df: DataFrame) -> DataFrame:
        return retain_latest(df, capacity).drop("n_kept")

    def update_buffers(batch: DataFrame, batch_id: int) -> None:
        table.update(batch, batch_id, ["node_id"], get_latest_entries, n_buckets)

    return for_each_batch(entries, target, update_buffers, interval)


def read_buffers(spark: SparkSession, target: str) -> DataFrame:
    """Return each node's retained entries, with ``pos`` starting at 0 for the oldest."""
    return BucketedTable(spark, target).read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_COUNT_KEY).agg(
        *(F.sum(c).alias(c) for c in ("n_entries", "n_exceptions"))
    )


def level_counts_table(spark: SparkSession, target: str) -> MergedTable:
    """Return the table of entry and exception counts per node, period and level."""
    return MergedTable(spark, target, _COUNTS_SCHEMA, _sum_counts)


def maintain_level_counts(
    entries: DataFrame,
    target: str,
    period_ms: int = 5 * MINUTE_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate deduplicated entries into ``level_counts_table``. Late entries update their event-time period."""
    increments = entries.select(
        "entry_id",
        "node_id",
        floor_to_multiple("epoch_ms", period_ms).alias("period_ms"),
        "level",
        F.lit(1).alias("n_entries"),
        F.col("exception").isNotNull().cast("int").alias("n_exceptions"),
    )
    table = level_counts_table(entries.sparkSession, target)
    deduplicated = deduplicate_stream(increments, "entry_id").drop("entry_id")
    return publish_batches(deduplicated, target, table.add, interval)


def stream_retain_last(spark: SparkSession, tables: str) -> DataFrame:
    """Stream log entries into per-node buffers of the latest 5000 entries, and return the buffers."""
    columns = ["entry_id", "epoch_ms", "level", "message"]
    target = scratch_folder(spark, "buffers")
    entries = stream_table(spark, tables, "log_entries").select("node_id", *columns)
    maintain_buffers(entries, target).awaitTermination()
    return read_buffers(spark, target).select("node_id", "pos", *columns)


def stream_log_level_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream log entries and return their counts per node, level and five-minute window."""
    target = scratch_folder(spark, "level-counts")
    maintain_level_counts(
        stream_table(spark, tables, "log_entries"), target
    ).awaitTermination()
    return level_counts_table(spark, target).read()
