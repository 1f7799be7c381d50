"""Helpers for running streaming queries with exactly-once semantics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slicewright.scratch import PARQUET_OPTIONS, scratch_scope
from slicewright.session import task_count
from slicewright.sinks.batches import has_batch
from slicewright.sources.tables import UNLIMITED_FILE_AGE

BatchJob = Callable[[DataFrame, int], None]

# Deduplication state can outgrow the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ChainedStreams(NamedTuple):
    """Two streaming queries where the second consumes the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait for the second query to terminate. If either fails, stop both and raise the error."""
        try:
            while not self.second.awaitTermination(1):
                if error := self.first.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = dict(_STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(task_count(spark))

    # A query copies the session config at startup, so the config can be restored right afterwards.
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{target}/_progress")
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to_table(
    df: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table through Spark's exactly-once file sink."""
    writer = df.writeStream.format("parquet").options(
        path=f"{target}/rows", **PARQUET_OPTIONS
    )
    return _start_query(df.sparkSession, writer, target, interval)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows committed by ``append_to_table``."""
    return spark.read.parquet(f"{target}/rows")


def stream_appended(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read the rows committed by ``append_to_table`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(f"{target}/rows")
    )


def for_each_batch(
    df: DataFrame,
    target: str,
    batch_job: BatchJob,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_job(batch_df, batch_id)`` at least once per micro-batch, then clean up its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_job(batch_df, batch_id)

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        target,
        interval,
    )


def run_periodically(
    spark: SparkSession, target: str, job: Callable[[], object], interval: str | None
) -> StreamingQuery:
    """Run ``job`` every ``interval``, or once if there is none. The job must track its own progress."""
    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(ticks, target, lambda *_: job(), interval)


def publish_batches(
    df: DataFrame,
    target: str,
    publish: BatchJob,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``publish(batch_df, batch_id)`` to write each micro-batch to its ``batch_folder`` in ``target``.

    Publishing is idempotent: a replayed batch is not written again if its folder already exists.
    """

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(batch_df.sparkSession, target, batch_id):
            # The batch must still be evaluated so that the query's state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish(batch_df, batch_id)

    return for_each_batch(df, target, publish_once, interval, mode)
