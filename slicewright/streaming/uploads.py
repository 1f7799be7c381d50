"""Streaming jobs for completed uploads that arrive as table rows. For a filesystem source, see ``folders``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicewright.functions.binary import byte_count, lf_count, sha256
from slicewright.operators.limits import Limits
from slicewright.plans.partitioning.uploads import partition_csv_content
from slicewright.scratch import scratch_folder
from slicewright.sinks.batches import MergedTable
from slicewright.sources.schemas import TABLE_SCHEMAS
from slicewright.sources.tables import stream_table, scan_large_rows
from slicewright.sources.uploads import VERSION_ORDER, filter_by_extension
from slicewright.streaming.deliveries import deduplicate_stream
from slicewright.streaming.runner import (
    append_to_table,
    stream_appended,
    for_each_batch,
    publish_batches,
    read_appended,
)

_EVENT_SCHEMA = f"{TABLE_SCHEMAS['uploads']}, n_bytes bigint, sha256 string"
_CATALOG_SCHEMA = """path string, uploaded_at timestamp, upload_id bigint, username string,
    n_bytes bigint, n_lines bigint, n_versions bigint"""


def record_upload_events(
    uploads: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append one event per upload, with its attributes and content, for downstream consumers."""
    metadata_columns = {"n_bytes": byte_count("content"), "sha256": sha256("content")}
    return append_to_table(
        deduplicate_stream(uploads, "upload_id").withColumns(metadata_columns),
        target,
        interval,
    )


def upload_events(spark: SparkSession, target: str) -> DataFrame:
    """Read the events written by ``record_upload_events``."""
    return scan_large_rows(spark, lambda session: read_appended(session, target))


def consume_events(
    spark: SparkSession,
    target: str,
    next_step: Callable[[DataFrame], None],
    name: str = "next-step",
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``next_step`` on each micro-batch of events that ``record_upload_events`` writes to ``target``.

    A failed batch is retried when the query restarts. Each consumer ``name`` has its own checkpoint.
    """
    events = scan_large_rows(
        spark, lambda session: stream_appended(session, target, _EVENT_SCHEMA)
    )
    return for_each_batch(
        events,
        f"{target}/steps/{name}",
        lambda batch_df, _: next_step(batch_df),
        interval,
    )


def partition_arrivals(
    uploads: DataFrame, target: str, limits: Limits, interval: str | None = None
) -> StreamingQuery:
    """Append the partitions of every CSV upload as ``upload_id, part_id, n_lines, content``."""
    csv_uploads = filter_by_extension(uploads, "csv").select("upload_id", "content")
    partitions = partition_csv_content(
        deduplicate_stream(csv_uploads, "upload_id"), limits
    )
    binary_partitions = partitions.withColumn(
        "content", F.col("text").cast("binary")
    ).drop("text")
    return append_to_table(binary_partitions, target, interval)


def _latest_per_path(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*VERSION_ORDER, "username", "n_bytes", "n_lines")).alias(
        "latest"
    )
    merged = versions.groupBy("path").agg(
        latest, F.sum("n_versions").alias("n_versions")
    )
    return merged.select("path", "latest.*", "n_versions")


def catalog_table(spark: SparkSession, target: str) -> MergedTable:
    """Return the drop folder catalog, with one row per path describing its latest upload."""
    return MergedTable(spark, target, _CATALOG_SCHEMA, _latest_per_path)


def maintain_catalog(
    uploads: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert uploads into ``catalog_table``. Bytes and lines are counted map-side to avoid shuffling content."""
    versions = uploads.select(
        "path",
        *VERSION_ORDER,
        "username",
        byte_count("content").alias("n_bytes"),
        lf_count(F.col("content")).alias("n_lines"),
        F.lit(1).alias("n_versions"),
    )
    catalog = catalog_table(uploads.sparkSession, target)
    return publish_batches(
        deduplicate_stream(versions, "upload_id"), target, catalog.add, interval
    )


def stream_upload_listener(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the uploads into a table of events, and return the events without their content."""
    target = scratch_folder(spark, "upload-events")
    record_upload_events(
        stream_table(spark, tables, "uploads"), target
    ).awaitTermination()
    return upload_events(spark, target).select(
        "upload_id",
        "filename",
        "path",
        "size",
        "username",
        "event",
        "n_bytes",
        "sha256",
    )


def stream_partition_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the CSV uploads into a table of 10 KB partitions, and return the partition metadata."""
    uploads = stream_table(spark, tables, "uploads")
    target = scratch_folder(spark, "partitions")
    partition_arrivals(uploads, target, Limits.of(10, "KB")).awaitTermination()
    return read_appended(spark, target).select(
        "upload_id",
        "part_id",
        byte_count("content").alias("n_bytes"),
        "n_lines",
        sha256("content").alias("sha256"),
    )


def stream_folder_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the uploads into the drop folder catalog, and return the catalog."""
    target = scratch_folder(spark, "catalog")
    maintain_catalog(stream_table(spark, tables, "uploads"), target).awaitTermination()
    uploaded_ms = F.unix_millis("uploaded_at").alias("uploaded_ms")
    catalog = catalog_table(spark, target).read()
    return catalog.select(
        "path", "upload_id", "username", uploaded_ms, "n_bytes", "n_lines", "n_versions"
    )
