"""Watch a drop folder and process every version of its files exactly once in downstream steps.

A ``FileLedger`` under ``target`` records each poll of the folder. Each step processes the polls in order,
tracks its own progress, and reads the files from their stored copies.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicewright.functions.paths import limit_path_length
from slicewright.operators.json_boundaries import count_items
from slicewright.operators.limits import Limits
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.operators.pieces import flat_map_with_files
from slicewright.plans.partitioning.csv_files import build_line_pieces
from slicewright.plans.partitioning.json_files import (
    build_array_pieces,
    closed_array,
    scan_arrays,
)
from slicewright.plans.partitioning.runs import partition_name
from slicewright.scratch import write_table
from slicewright.sinks.batches import (
    appearing_whole,
    count_batches,
    batch_folder,
    read_batches,
)
from slicewright.sinks.files import write_files
from slicewright.sinks.resumable import staging_folder
from slicewright.sources.arrivals import FileLedger, WatchOptions
from slicewright.sources.files import FileSet
from slicewright.sources.uploads import upload_attributes, filter_by_extension
from slicewright.storage import TaskFiles, require_task_accessible
from slicewright.streaming.runner import run_periodically

MAX_CONTENT_BYTES = 256 << 20

_PARTITION_SCHEMA = """path string, version_no bigint, part_id bigint, n_items bigint, n_bytes bigint, sha256 string,
    location string"""
_REJECTED_SCHEMA = "path string, version_no bigint, status string, reason string"


def watch_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    interval: str | None = None,
    watch_options: WatchOptions = WatchOptions(),
) -> StreamingQuery:
    """Record an event for every file that is created or overwritten in ``folder``.

    The folder is polled every ``interval``, or once if none is given. A later call with the same
    ``target`` resumes where the previous one stopped. Only listings are shuffled, never file content.
    """
    return run_periodically(
        spark,
        target,
        partial(FileLedger(spark, target).look, folder, watch_options),
        interval,
    )


def read_file_events(
    spark: SparkSession, target: str, poll_no: int | None = None
) -> DataFrame:
    """Return each recorded upload's attributes, ``look_no``, ``version_no`` (zero-based per path) and ``sha256``.

    ``location`` points to the stored copy, for use by ``with_content`` and ``get_stored_copies``.
    """
    versions = FileLedger(spark, target).versions(poll_no)
    return versions.select(
        *upload_attributes("version_no"), "look_no", "version_no", "sha256", "location"
    )


def read_path_errors(spark: SparkSession, target: str) -> DataFrame:
    """Return the unreadable files and folders as ``path, look_no, error``. They are retried on every poll."""
    return FileLedger(spark, target).failures()


def with_content(
    events: DataFrame, max_content_bytes: int = MAX_CONTENT_BYTES
) -> DataFrame:
    """Convert events to uploads by adding a ``content`` column.

    ``content`` is null for files larger than ``max_content_bytes``; read those with ``get_stored_copies``.
    """

    def read_content(files: TaskFiles, row: dict) -> Iterator[dict]:
        yield {
            **row,
            "content": (
                files.read(row["location"])
                if row["size"] <= max_content_bytes
                else None
            ),
        }

    repartitioned = events.repartition(get_stored_copies(events).n_tasks)
    return flat_map_with_files(
        repartitioned, read_content, f"{events.schema.toDDL()}, content binary"
    )


def get_stored_copies(events: DataFrame) -> FileSet:
    """Return the files for one poll's events, keyed by ``path``, for parallel byte-range reads at any file size."""
    return FileSet.of(
        events.select(
            F.col("path").alias("name"), "location", F.col("size").alias("n_bytes")
        )
    )


def consume_events(
    spark: SparkSession,
    target: str,
    handler: Callable[[DataFrame], None],
    name: str = "next-step",
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with the events of each poll recorded by ``watch_folder``, after applying ``with_content``.

    If the handler fails, that poll is redelivered on restart. Progress is tracked separately per ``name``.
    """

    def process_poll(events: DataFrame, _: str) -> None:
        if not events.isEmpty():
            handler(with_content(events))

    progress = f"{target}/steps/{name}"
    return run_periodically(
        spark,
        progress,
        partial(_process_pending_polls, spark, target, progress, process_poll),
        interval,
    )


def partition_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    limits: Limits,
    interval: str | None = None,
    watch_options: WatchOptions = WatchOptions(whole_digests=False),
) -> StreamingQuery:
    """Watch a folder and split every version of its ``.csv`` and ``.json`` files into partitions exactly once.

    Partitions are written to ``<target>/files/<path>/v<version_no>-<id>/p_NNNNN.<extension>``, in the same
    format as ``partition_csv`` and ``partition_json``, and are committed once ``read_partition_manifest``
    lists them. Each version is split in parallel, as it was when polled. After an interruption, its missing
    partitions are written and existing ones are kept.
    """
    step = partial(_partition_versions, require_task_accessible(spark, target), limits)

    def poll() -> None:
        FileLedger(spark, target).look(folder, watch_options)
        _process_pending_polls(spark, target, f"{target}/partitions", step)

    return run_periodically(spark, target, poll, interval)


def read_partition_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per file written by ``partition_folder``. ``n_items`` counts data lines or array elements."""
    return read_batches(spark, f"{target}/partitions", "manifest", _PARTITION_SCHEMA)


def read_rejected_files(spark: SparkSession, target: str) -> DataFrame:
    """Return the JSON file versions that are malformed or not an array, with ``status`` and ``reason``."""
    return read_batches(spark, f"{target}/partitions", "rejected", _REJECTED_SCHEMA)


def _process_pending_polls(
    spark: SparkSession,
    target: str,
    progress: str,
    step: Callable[[DataFrame, str], None],
) -> None:
    """Run ``step(events, folder)`` for each unprocessed poll. The folder is committed only if the step succeeds."""
    for poll_no in range(
        count_batches(spark, progress), FileLedger(spark, target).look_count()
    ):
        with appearing_whole(spark, batch_folder(progress, poll_no)) as folder:
            step(read_file_events(spark, target, poll_no), folder)


def _partition_versions(
    target: str, limits: Limits, events: DataFrame, report: str
) -> None:
    spark = events.sparkSession
    output = f"{target}/files"
    version_folder = F.format_string(
        "%s/v%d-%s", "path", "version_no", F.right("location", F.lit(8))
    )
    versions = events.withColumn(
        "file",
        limit_path_length(
            version_folder, f"{output}/{partition_name(1 << 63, 'json')}"
        ),
    )
    version_lookup = materialize_with_size(
        versions.select("file", "path", "version_no")
    )
    manifest, rejected = (
        spark.read.schema(schema).parquet()
        for schema in (_PARTITION_SCHEMA, _REJECTED_SCHEMA)
    )

    with staging_folder(spark, target) as staging:
        for extension in "csv", "json":
            files = get_stored_copies(
                filter_by_extension(versions, extension).withColumn(
                    "path", F.col("file")
                )
            )
            if not files.n_bytes and files.listing.isEmpty():
                continue
            write = partial(
                _write_partitions,
                output,
                extension,
                staging=staging.location,
                keep_existing=True,
            )
            if extension == "csv":
                line_pieces = build_line_pieces(files, limits, header=True)
                written = write(
                    line_pieces.pieces,
                    content=line_pieces.content,
                    n_bytes=line_pieces.n_bytes,
                )
                written = written.withColumn("n_items", F.col("n_items") - 1)
            else:
                arrays = scan_arrays(spark, files).stored()
                rejected = lookup(arrays.rejected(), version_lookup, ["file"]).select(
                    rejected.columns
                )
                written = write(
                    build_array_pieces(arrays, limits),
                    content=closed_array,
                    count=count_items,
                )
            manifest = manifest.union(
                lookup(written, version_lookup, ["file"]).select(manifest.columns)
            )
    write_table(manifest, f"{report}/manifest")
    write_table(rejected, f"{report}/rejected")


def _write_partitions(
    output: str, ending: str, pieces: DataFrame, **options
) -> DataFrame:
    def get_partition_path(file: str, part_id: int) -> str:
        return f"{file}/{partition_name(part_id, ending)}"

    written = write_files(
        pieces, output, ["file", "part_id"], "pos", get_partition_path, **options
    )
    return written.withColumnRenamed("n_records", "n_items")
