"""Base64 file downloads and uploads, as whole files or in chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.functions.binary import (
    byte_count,
    split_into_chunks,
    is_base64,
    sha256,
    to_base64,
)
from slicewright.functions.json_text import (
    number_literal,
    object_literal,
    string_literal,
)
from slicewright.functions.paths import (
    ancestors,
    base_name,
    limit_path_length,
    is_safe_path,
    safe_segment,
    sanitize_segments,
)
from slicewright.operators.limits import require_positive
from slicewright.operators.pieces import flat_map_with_files
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize, measured, scratch_folder, write_table
from slicewright.session import task_count
from slicewright.sinks.files import write_unbounded_files
from slicewright.sinks.tables import LoadResult, publish_table
from slicewright.sinks.versions import new_version
from slicewright.sources.files import (
    OPEN_COST_BYTES,
    FileSet,
    Paths,
    add_file_status,
    plan_byte_ranges,
    read_ranges,
)
from slicewright.sources.remote import fetch_remote_files
from slicewright.sources.tables import read_table
from slicewright.sources.uploads import (
    filter_by_paths,
    current_contents,
    distinct_contents,
)
from slicewright.status import IO_OPERATION_FAILED, IS_DIRECTORY, NOT_FOUND, OK
from slicewright.storage import TaskFiles, is_task_accessible, qualify_location

CHUNK_BYTES = 10 << 20

# A row must stay under 2 GiB, and base64 encoding increases the size by a third.
_MAX_DOWNLOAD_BYTES = 1 << 30


def download_files(paths: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return ``name``, ``n_bytes`` and base64 ``content``, or an error status, for each distinct ``path``."""
    paths = paths.select("path").where(F.col("path").isNotNull()).distinct()
    files = current_contents(filter_by_paths(uploads, paths))
    folders = (
        uploads.select(F.explode(ancestors(F.col("path"))).alias("path"))
        .where(F.col("path") != "")
        .distinct()
        .withColumn("is_dir", F.lit(True))
    )
    file_exists = F.col("content").isNotNull()
    return (
        paths.join(files.hint("merge"), "path", "left")
        .join(folders, "path", "left")
        .select(
            "path",
            F.when(file_exists, OK)
            .when(F.col("is_dir"), IS_DIRECTORY)
            .otherwise(NOT_FOUND)
            .alias("status"),
            F.when(file_exists, base_name(F.col("path"))).alias("name"),
            byte_count("content").alias("n_bytes"),
            to_base64("content").alias("content"),
        )
    )


def download_from_filesystem(paths: DataFrame, root: str) -> DataFrame:
    """Like ``download_files``, but read from the filesystem directory ``root``.

    Paths are relative to ``root`` and aren't normalized, so one with an empty, ``.`` or ``..`` segment isn't found.
    A file that is unreadable or too large for one row gets ``IO_OPERATION_FAILED`` and an ``error``;
    ``chunk_from_filesystem`` handles files of any size. File statuses are fetched first so that the
    number of read tasks scales with the total size.
    """
    spark = paths.sparkSession
    root = qualify_location(spark, root)

    def read_file(files: TaskFiles, row: dict) -> list[dict]:
        if row["kind"] != "file" and not row["error"]:
            return [
                {
                    **row,
                    "status": IS_DIRECTORY if row["kind"] == "folder" else NOT_FOUND,
                }
            ]
        try:
            if row["error"] or row["n_bytes"] > _MAX_DOWNLOAD_BYTES:
                raise OSError(
                    row["error"]
                    or f"File too large for one response, download it in chunks: {row['path']}"
                )
            return [{**row, "status": OK, "content": files.read(row["location"])}]
        except OSError as error:
            return [{**row, "status": IO_OPERATION_FAILED, "error": str(error)}]

    requested_paths = paths.select("path").where(F.col("path").isNotNull()).distinct()
    location = F.when(
        is_safe_path(F.col("path"), root),
        F.concat(F.lit(f"{root.rstrip('/')}/"), "path"),
    )
    has_direct_access = is_task_accessible(spark, root)
    file_statuses, metrics = measured(
        add_file_status(
            requested_paths.withColumn("location", location), has_direct_access
        ),
        n_bytes=F.sum(F.col("n_bytes") + OPEN_COST_BYTES),
    )
    repartitioned = (
        file_statuses if has_direct_access else fetch_remote_files(file_statuses)
    ).repartition(task_count(spark, metrics["n_bytes"] or 0))
    return flat_map_with_files(
        repartitioned,
        read_file,
        "path string, status string, error string, content binary",
    ).select(
        "path",
        "status",
        F.when(F.col("status") == OK, base_name(F.col("path"))).alias("name"),
        byte_count("content").alias("n_bytes"),
        to_base64("content").alias("content"),
        "error",
    )


def serve_downloads(paths: DataFrame, root: str) -> DataFrame:
    """Return the download ``status`` and JSON ``response`` for each distinct ``path`` under ``root``."""
    status = F.col("status")
    file_json = object_literal(
        name=string_literal(F.col("name")),
        size=number_literal(F.col("n_bytes")),
        content=F.concat(F.lit('"'), "content", F.lit('"')),
    )
    reason = (
        F.when(status == IS_DIRECTORY, F.concat(F.lit("Path is a directory: "), "path"))
        .when(status == NOT_FOUND, F.concat(F.lit("File not found: "), "path"))
        .otherwise(F.col("error"))
    )
    response = F.when(status == OK, file_json).otherwise(
        object_literal(error=string_literal(F.col("reason")))
    )
    downloads = download_from_filesystem(paths, root).withColumn("reason", reason)
    return downloads.select("path", "status", response.alias("response"))


def chunk_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``content`` into one row per chunk, each base64-encoded separately. ``done`` marks the last chunk."""
    require_positive(chunk_bytes, "the chunk size")
    keys = files.drop("content").columns
    chunks = files.withColumn("file_size", byte_count("content")).select(
        *keys,
        "file_size",
        F.posexplode(split_into_chunks(F.col("content"), chunk_bytes)).alias(
            "chunk_no", "chunk"
        ),
    )
    return _encode_chunks(chunks, keys, chunk_bytes)


def chunk_from_filesystem(
    spark: SparkSession, paths: Paths, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like ``chunk_files``, but for files of any size, keyed by ``file``. Each chunk is read independently."""
    require_positive(chunk_bytes, "the chunk size")
    files = FileSet.at(spark, paths)
    chunks = read_ranges(
        plan_byte_ranges(files.listing, files.n_tasks, chunk_bytes)
    ).select(
        "file",
        F.col("n_bytes").alias("file_size"),
        F.col("block_no").alias("chunk_no"),
        F.coalesce("content", F.raise_error(F.col("error"))).alias("chunk"),
    )
    return _encode_chunks(chunks, ["file"], chunk_bytes)


def _encode_chunks(chunks: DataFrame, keys: list[str], chunk_bytes: int) -> DataFrame:
    chunk_no = F.col("chunk_no").cast("long")
    n_read = byte_count("chunk")
    next_offset = chunk_no * chunk_bytes + n_read
    return chunks.select(
        *keys,
        chunk_no,
        "file_size",
        n_read.alias("n_read"),
        next_offset.alias("next_offset"),
        (next_offset == F.col("file_size")).alias("done"),
        to_base64("chunk").alias("encoded"),
    )


def reassemble_files(chunks: DataFrame, key: str) -> DataFrame:
    """Reassemble the output of ``chunk_files``. Each file came from a single row, so it fits the row size limit."""
    content = F.expr("listagg(unbase64(encoded)) WITHIN GROUP (ORDER BY chunk_no)")
    return chunks.groupBy(key).agg(content.alias("content"))


def decode_calls(calls: DataFrame) -> DataFrame:
    """Decode valid base64 chunks into binary ``content``, and keep any other payload as text in ``invalid``."""
    is_valid = (F.col("step") == "chunk") & is_base64(F.col("content"))
    return calls.select(
        "session_id",
        "call_no",
        "step",
        "path",
        F.when(is_valid, F.try_to_binary("content", F.lit("base64"))).alias("content"),
        F.when(~is_valid, F.col("content")).alias("invalid"),
    )


def write_sessions(calls: DataFrame, folder: str) -> DataFrame:
    """Write each session's chunks to the file ``<session_id>/<path>``, and return the file metadata.

    ``calls`` must be decoded and all carry their session's ``path``. Calls without content add
    no bytes, but at least one is required to write an empty file.
    """
    name = F.concat_ws(
        "/",
        safe_segment(F.col("session_id")),
        sanitize_segments(F.coalesce("path", F.lit(""))),
    )
    name = limit_path_length(name, qualify_location(calls.sparkSession, folder))
    content = F.coalesce("content", F.lit(b"")).alias("content")
    chunks = calls.select("session_id", name.alias("name"), "call_no", content)
    written_files = write_unbounded_files(
        chunks, folder, ["session_id", "name"], "call_no", lambda _, name: name
    )
    return written_files.select("session_id", "n_bytes", "sha256", "location")


def classify_calls(calls: DataFrame) -> DataFrame:
    """Decode and deduplicate calls, adding the session's ``status`` and ``path`` and any rejection reason (``refusal``).

    A session opens at its first ``start`` and closes at the first ``end`` after that.
    """
    step, call_no = F.col("step"), F.col("call_no")
    start_no = F.when(step == "start", call_no)
    end_no = F.when(step == "end", call_no)
    distinct_calls = decode_calls(calls).distinct()
    sessions = Sequences.of(
        distinct_calls, ["session_id"], ["call_no"], within=calls
    ).overall(
        opened_at=F.min(start_no),
        start_path=F.min_by("path", start_no),
        last_end=F.max(end_no),
    )
    opened_at = F.col("opened_at")
    status = (
        F.when(opened_at.isNull(), "unknown")
        .when(F.col("last_end") > opened_at, "complete")
        .otherwise("open")
    )
    rejection_reason = (
        F.when(step != "chunk", None)
        .when(opened_at.isNull() | (call_no < opened_at), "the session wasn't started")
        .when(F.col("earlier_end") > opened_at, "the session had ended")
        .when(F.col("content").isNull(), "the content isn't valid base64")
    )
    return sessions.before(earlier_end=(F.max, end_no)).select(
        "session_id",
        "call_no",
        "step",
        status.alias("status"),
        F.col("start_path").alias("path"),
        rejection_reason.alias("refusal"),
        F.when(rejection_reason.isNull(), F.col("content")).alias("content"),
        F.when(
            rejection_reason.isNotNull(), F.coalesce("invalid", to_base64("content"))
        ).alias("sent"),
    )


def reassemble_uploads(calls: DataFrame, target: str) -> LoadResult:
    """Publish the files of complete sessions, a summary row per session, and the rejected chunk calls."""
    classified = materialize(classify_calls(calls))
    sessions = classified.groupBy("session_id", "status", "path").agg(
        F.count("content").alias("n_chunks"),
        F.count("refusal").alias("n_refused"),
        F.zeroifnull(F.sum(byte_count("content"))).alias("n_bytes"),
    )
    rejected_calls = classified.where(F.col("refusal").isNotNull())
    rejected_calls = rejected_calls.select("session_id", "call_no", "refusal", "sent")
    with new_version(calls.sparkSession, target) as folder:
        files = write_sessions(
            classified.where(F.col("status") == "complete"), f"{folder.location}/files"
        )
        report = sessions.join(files.drop("n_bytes"), "session_id", "left")
        return LoadResult(
            write_table(report, f"{folder.location}/rows"),
            write_table(rejected_calls, f"{folder.location}/quarantine"),
        )


def whole_file_download(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full content, or an error status, of every file named in a partition request."""
    requests = read_table(spark, tables, "partition_requests")
    return download_files(requests, read_table(spark, tables, "uploads"))


def chunked_download(spark: SparkSession, tables: str) -> DataFrame:
    """Store every file in the drop folder as base64-encoded 10 MiB chunks, and return the chunk metadata."""
    chunks = chunk_files(current_contents(read_table(spark, tables, "uploads")))
    stored_chunks = publish_table(chunks, scratch_folder(spark, "downloads"))
    return stored_chunks.withColumn("encoded_sha256", sha256("encoded")).drop("encoded")


def chunk_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip every upload through stored 1 KiB chunks, and compare the result with the original."""
    originals = distinct_contents(read_table(spark, tables, "uploads"))
    stored_chunks = publish_table(
        chunk_files(originals, 1024), scratch_folder(spark, "chunks")
    )
    chunk_stats = stored_chunks.groupBy("upload_id").agg(
        F.count("*").alias("n_chunks"),
        F.sum(byte_count("encoded")).alias("encoded_chars"),
    )
    return (
        reassemble_files(stored_chunks, "upload_id")
        .join(originals.toDF("upload_id", "original").hint("merge"), "upload_id")
        .join(chunk_stats, "upload_id")
        .select(
            "upload_id",
            "n_chunks",
            "encoded_chars",
            byte_count("content").alias("n_bytes"),
            sha256("content").alias("sha256"),
            (F.col("content") == F.col("original")).alias("identical"),
        )
    )


def chunked_upload_reassembly(spark: SparkSession, tables: str) -> DataFrame:
    """Reassemble every chunked upload, and report rejected chunks and incomplete sessions."""
    calls = read_table(spark, tables, "transfer_calls")
    return reassemble_uploads(
        calls, scratch_folder(spark, "reassembled")
    ).accepted.drop("location")
