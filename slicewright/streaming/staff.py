"""Streaming upserts of uploaded JSON batches into the staff table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slicewright.plans.records.staff import (
    JSON_TYPES,
    select_json_uploads,
    merge_json,
    staff_table,
)
from slicewright.scratch import scratch_folder
from slicewright.sources.tables import stream_table
from slicewright.streaming.deliveries import deduplicate_stream
from slicewright.streaming.runner import publish_batches


def import_upload_stream(
    uploads: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of uploads into ``staff_table``. Replaying a batch is a no-op."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_json(batch_df, staff_table(batch_df.sparkSession, target), batch_id)

    return publish_batches(
        deduplicate_stream(select_json_uploads(uploads), "upload_id"),
        target,
        upsert_batch,
        interval,
    )


def staff_json_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Import the uploaded JSON batches, and return the latest record for each id."""
    target = scratch_folder(spark, "staff")
    import_upload_stream(
        stream_table(spark, tables, "uploads"), target
    ).awaitTermination()
    return (
        staff_table(spark, target).read().select(*JSON_TYPES, "upload_id", "n_records")
    )
