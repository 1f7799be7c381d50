"""Reassemble chunked uploads from a stream of out-of-order transfer calls.

Chunks are never held in streaming state, where a large upload would overload a single task. One query
appends the calls to a table. A second reads that table's metadata columns and maintains a small aggregate
per session, including which data files contain its calls. Only those files are re-read, and only once
the aggregate shows that the session may be complete. The first batch to find a session complete writes
its batch ID to a marker file, so that calls after the end call don't emit the session again.
"""

from collections.abc import Iterator

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.operators.batches import Batches
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.operators.pieces import flat_map_with_files
from slicewright.plans.drop_folder.transfers import decode_calls, write_sessions
from slicewright.scratch import checkpoint, materialize, scratch_folder, write_table
from slicewright.session import task_count
from slicewright.sinks.batches import appearing_whole, batch_folder, read_batches
from slicewright.sources.tables import stream_table
from slicewright.storage import TaskFiles, literal, require_task_accessible
from slicewright.streaming.deliveries import deduplicate_stream
from slicewright.streaming.runner import (
    ChainedStreams,
    append_to_table,
    stream_appended,
    publish_batches,
)

_READ_BATCH_ROWS = 16
_CALL_KEY_SCHEMA = "session_id string, call_no bigint"
_CALL_METADATA_SCHEMA = (
    f"{_CALL_KEY_SCHEMA}, step string, path string, has_content boolean"
)
_SESSION_SCHEMA = """session_id string, path string, n_chunks bigint, n_refused bigint, n_bytes bigint,
    sha256 string, location string"""


def _aggregate_session_stats(stored_calls: DataFrame) -> DataFrame:
    step, call_no = F.col("step"), F.col("call_no")
    return stored_calls.groupBy("session_id").agg(
        F.count("*").alias("n_calls"),
        F.bool_or((step == "start") & (call_no == 0)).alias("started"),
        F.min(F.when((step == "end") & (call_no > 0), call_no)).alias("end_no"),
        F.collect_set("_metadata.file_name").alias("files"),
    )


def _filter_calls_through_end(calls: DataFrame, sessions) -> DataFrame:
    """Return the calls of each session in ``sessions``, from 0 through its ``end_no``."""
    joined = lookup(calls, sessions, ["session_id"], how="inner")
    return joined.where(F.col("call_no") <= F.col("end_no"))


def _find_complete_sessions(calls: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` that have every call up to their first end call."""
    return (
        _filter_calls_through_end(calls, candidates.select("session_id", "end_no"))
        .groupBy("session_id", "end_no")
        .agg(
            F.count("*").alias("n_calls"),
            F.min_by("path", "call_no").alias("path"),
            F.count_if("has_content").alias("n_chunks"),
            F.count_if((F.col("step") == "chunk") & ~F.col("has_content")).alias(
                "n_refused"
            ),
        )
        .where(F.col("n_calls") - 1 == F.col("end_no"))
    )


def _read_stored_calls(
    sessions_by_file: DataFrame, folder: str, schema: str
) -> DataFrame:
    """Read each listed ``file`` of the calls table on the executors, filtered to its listed session IDs."""
    files = TaskFiles.of(sessions_by_file.sparkSession)
    columns = [field.split()[0] for field in schema.split(",")]

    def read_calls(batches: Batches) -> Batches:
        for file_name, session_ids in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            with files.open(f"{folder}/{file_name}") as file:
                for calls in pq.ParquetFile(file).iter_batches(
                    _READ_BATCH_ROWS, columns=columns
                ):
                    yield calls.filter(
                        pc.is_in(calls["session_id"], session_ids.values)
                    )

    return sessions_by_file.mapInArrow(read_calls, schema)


def _mark_newly_complete_sessions(
    sessions: DataFrame, marker_folder: str, batch_id: int
) -> DataFrame:
    """Return the complete ``sessions`` not marked by an earlier batch, writing ``batch_id`` to their marker files."""

    def mark_if_new(files: TaskFiles, row: dict) -> Iterator[dict]:
        marker_path = f"{marker_folder}/{row['mark'][:2]}/{row['mark']}"
        if files.entry(marker_path).kind != "file":
            files.put(marker_path, b"%d" % batch_id)
        elif int(files.read(marker_path)) < batch_id:
            return
        yield row

    return flat_map_with_files(
        sessions.withColumn("mark", F.sha2("session_id", 256)),
        mark_if_new,
        sessions.schema.toDDL(),
    )


def _write_completed_sessions(
    session_stats: DataFrame, target: str, batch_id: int
) -> DataFrame:
    """Write a file for each session completed in this batch, and return the files' metadata."""
    candidates = session_stats.where(
        F.col("started") & (F.col("n_calls") > F.col("end_no"))
    )
    sessions_by_file = candidates.select("session_id", F.explode("files").alias("file"))
    sessions_by_file = sessions_by_file.repartition(
        task_count(session_stats.sparkSession), "file"
    ).groupBy("file")
    sessions_by_file = checkpoint(sessions_by_file.agg(F.collect_list("session_id")))
    calls_path = f"{target}/calls/rows"

    completed = _find_complete_sessions(
        _read_stored_calls(sessions_by_file, calls_path, _CALL_METADATA_SCHEMA),
        candidates,
    )
    completed = materialize_with_size(
        _mark_newly_complete_sessions(completed, f"{target}/marks", batch_id),
        materialize,
    )
    chunks = _filter_calls_through_end(
        _read_stored_calls(
            sessions_by_file, calls_path, f"{_CALL_KEY_SCHEMA}, content binary"
        ),
        completed,
    )
    return completed.rows.join(write_sessions(chunks, f"{target}/files"), "session_id")


def reassemble_transfer_stream(
    calls: DataFrame, target: str, interval: str | None = None
) -> ChainedStreams:
    """Write each session's file under ``target/files`` once, as soon as the session is complete."""
    # Adaptive query execution is disabled in a micro-batch's SparkSession, so run the joins in this one.
    spark = calls.sparkSession
    target = require_task_accessible(spark, target)

    def write_batch(session_stats: DataFrame, batch_id: int) -> None:
        with appearing_whole(spark, batch_folder(target, batch_id)) as folder:
            write_table(session_stats, f"{folder}/tallies")
            completed = _write_completed_sessions(
                spark.read.parquet(f"{literal(folder)}/tallies"), target, batch_id
            )
            write_table(completed, f"{folder}/sessions")

    decoded = decode_calls(calls).where(F.col("call_no") >= 0).drop("invalid")
    deduplicated = deduplicate_stream(decoded, "session_id", "call_no").withColumn(
        "has_content", F.isnotnull("content")
    )
    ingest_query = append_to_table(deduplicated, f"{target}/calls", interval)
    if not interval:
        ingest_query.awaitTermination()
    session_stats = _aggregate_session_stats(
        stream_appended(spark, f"{target}/calls", _CALL_METADATA_SCHEMA)
    )
    return ChainedStreams(
        ingest_query,
        publish_batches(session_stats, target, write_batch, interval, "update"),
    )


def read_completed_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per file written by ``reassemble_transfer_stream``, including its ``location``."""
    return read_batches(spark, target, "sessions", _SESSION_SCHEMA)


def stream_chunk_reassembly(spark: SparkSession, tables: str) -> DataFrame:
    """Reassemble files from the stream of transfer calls, and return their metadata."""
    target = scratch_folder(spark, "reassembled")
    reassemble_transfer_stream(
        stream_table(spark, tables, "transfer_calls"), target
    ).awaitTermination()
    return read_completed_sessions(spark, target).drop("location")
