"""Write files with exact names and byte-exact content.

Spark's built-in writers generate file names and append a line terminator to every row. This module
shuffles the pieces of each file to one task, which streams them out in order. The task writes to a
temporary path and then renames, so retried and speculative tasks are idempotent.
"""

import hashlib
import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.functions.paths import base_name
from slicewright.operators.batches import (
    Batches,
    rows_to_batches,
    extend_schema,
    group_batches,
)
from slicewright.operators.pieces import ContentReader, copied_bytes, inline_content
from slicewright.operators.sequences import SEGMENT_COL, Sequences
from slicewright.scratch import checkpoint
from slicewright.session import task_count
from slicewright.storage import OwnFolder, TaskFiles, require_task_accessible

FileNamer = Callable[..., str | None]


def count_lf(chunks: Iterable[bytes]) -> int:
    return sum(chunk.count(b"\n") for chunk in chunks)


def write_files(
    pieces: DataFrame,
    folder: str,
    keys: Sequence[str],
    order: str,
    name: FileNamer,
    *,
    content: ContentReader = inline_content,
    count: Callable[[Iterable[bytes]], int] = count_lf,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    skip_blocked: bool = False,
    read_back: bool = True,
    n_bytes: int = 0,
    n_tasks: int | None = None,
    staging: str | None = None,
    keep_existing: bool = False,
) -> DataFrame:
    """Write one file per key from its pieces sorted by ``order``, and return one row per file.

    ``name(*key)`` gives the path relative to ``folder``; an existing file is overwritten. If it returns
    None, statistics are computed but no file is written. The result contains the keys, ``location``,
    ``n_pieces``, the ``first`` and ``last`` values of ``order``, ``n_bytes``, ``sha256`` and
    ``n_records`` (from ``count``). The last three are computed by reading the file back, or from the
    outgoing stream if ``read_back`` is false. Files are written when ``store`` materializes the result,
    so later actions don't rewrite them. If the pieces are byte ranges, pass their total ``n_bytes`` to
    derive the task count. ``n_tasks`` sets the count explicitly, e.g. for many small files.

    With ``skip_blocked``, a path that is a directory or has a file as an ancestor doesn't fail the job;
    its row has a null ``sha256``. With ``keep_existing``, existing files are only read for statistics.
    Temporary files are written under ``staging``, which defaults to a hidden directory in ``folder``.
    """
    spark = pieces.sparkSession
    folder, files = require_task_accessible(spark, folder), TaskFiles.of(spark)
    order_type = pieces.schema[order].dataType.simpleString()
    schema = extend_schema(
        pieces.select(*keys),
        f"""location string, n_pieces bigint, first {order_type}, last {order_type},
        n_bytes bigint, sha256 string, n_records bigint""",
    )
    attempts_folder = OwnFolder(
        spark, f"{staging or folder}/_attempts-{uuid.uuid4().hex}"
    )
    attempts_location = attempts_folder.location
    skipped_errors = (
        (IsADirectoryError, NotADirectoryError, FileExistsError) if skip_blocked else ()
    )

    def write_and_stream(chunks: Iterable[bytes], location: str) -> Iterable[bytes]:
        if not (keep_existing and files.entry(location).kind == "file"):
            chunks = _written(
                files, chunks, location, f"{attempts_location}/{uuid.uuid4().hex}"
            )
            if not read_back:
                return chunks
            deque(chunks, maxlen=0)
        return files.chunks(location)

    def write_partition(batches: Batches) -> Iterator[dict]:
        for key, file_pieces in group_batches(batches, keys):
            stats = dict(zip(keys, key))
            file_pieces = _track_piece_order(file_pieces, order, stats)
            chunks = content(file_pieces, files)
            try:
                if (relative_path := name(*key)) is not None:
                    stats["location"] = _join_path(folder, relative_path)
                    chunks = write_and_stream(chunks, stats["location"])
                stats["n_records"] = count(
                    _track_size_and_checksum(map(bytes, chunks), stats)
                )
            except skipped_errors:
                pass
            deque(file_pieces, maxlen=0)
            yield stats

    # AQE sizes partitions by shuffle bytes, which don't reflect the data that byte-range pieces refer to.
    if n_tasks is None and "content" not in pieces.columns:
        n_tasks = task_count(spark, n_bytes)
    partitioned_df = (
        pieces.repartition(n_tasks, *keys) if n_tasks else pieces.repartition(*keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, order)
    try:
        return store(
            sorted_df.mapInArrow(
                lambda batches: rows_to_batches(write_partition(batches), schema),
                schema,
            )
        )
    finally:
        attempts_folder.remove()


def build_manifest(
    written_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add the file ``name`` to a ``write_files`` result, and drop the piece statistics that aren't renamed."""
    manifest = written_df.withColumnsRenamed(dict(column_mapping)).withColumn(
        "name", base_name(F.col("location"))
    )
    return manifest.drop("n_pieces", "first", "last")


def write_unbounded_files(
    pieces: DataFrame,
    folder: str,
    keys: Sequence[str],
    order: str,
    name: FileNamer,
    **options,
) -> DataFrame:
    """Write files of unbounded size from pieces with a ``content`` column. See ``write_files``.

    A large file is never shuffled to a single task. Its segments are written in parallel as temporary
    part files and then concatenated. Returns the keys, ``location``, ``n_bytes`` and ``sha256``.
    """
    files = Sequences.of(pieces, keys, [order], n_bytes=F.octet_length("content"))
    return write_segments(files, folder, name, **options)


def write_segments(
    files: Sequences, folder: str, name: FileNamer, **options
) -> DataFrame:
    """Write files from pieces whose segments are already planned. See ``write_unbounded_files``."""
    keys, (order,), options = files.keys, files.order, {"read_back": False, **options}
    output_cols = [*keys, "location", "n_bytes", "sha256"]
    if not files.segmented:
        return write_files(files.rows, folder, keys, order, name, **options).select(
            output_cols
        )
    parts_name = f"_parts-{uuid.uuid4().hex}"

    def get_output_path(*key) -> str | None:
        if key[-1] is None:
            return name(*key[:-1])
        return f"{parts_name}/{hashlib.sha256(repr(key).encode()).hexdigest()}"

    parts_folder = OwnFolder(files.rows.sparkSession, f"{folder}/{parts_name}")
    try:
        written_df = write_files(
            files.rows, folder, files.segment_keys, order, get_output_path, **options
        )
        merged_df = concat_file_parts(
            written_df.where(F.isnotnull(SEGMENT_COL)),
            folder,
            keys,
            SEGMENT_COL,
            name,
            **options,
        )
    finally:
        parts_folder.remove()
    return (
        written_df.where(F.isnull(SEGMENT_COL))
        .select(output_cols)
        .union(merged_df.select(output_cols))
    )


def concat_file_parts(
    parts: DataFrame,
    folder: str,
    keys: Sequence[str],
    order: str,
    name: FileNamer,
    **options,
) -> DataFrame:
    """Concatenate part files (``location, n_bytes``) via ``write_files``, in one pass without shuffling their content."""
    range_cols = F.lit(0).alias("start"), F.col("n_bytes").alias("length")
    ranges = parts.select(*keys, order, "location", *range_cols)
    options = {"read_back": False, **options}
    if "n_bytes" not in options:
        options["n_bytes"] = parts.agg(F.sum("n_bytes")).first()[0] or 0
    return write_files(
        ranges, folder, keys, order, name, content=copied_bytes, **options
    )


def _join_path(folder: str, relative_path: str) -> str:
    if ".." in relative_path.split("/"):
        raise ValueError(
            f"the file name {relative_path!r} leads out of the output folder"
        )
    return f"{folder}/{relative_path}"


def _written(
    files: TaskFiles, chunks: Iterable[bytes], location: str, temp_location: str
) -> Iterator[bytes]:
    """Write each chunk to a temporary file and yield it, then move the file to ``location``."""
    filesystem, path = files.resolve(location)
    _, temp_path = files.resolve(temp_location)
    with filesystem.open_output_stream(temp_path, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            yield chunk
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(temp_path, path)


def _track_piece_order(pieces: Batches, order: str, stats: dict) -> Batches:
    for batch in pieces:
        stats.setdefault("first", batch[order][0].as_py())
        stats["last"] = batch[order][-1].as_py()
        stats["n_pieces"] = stats.get("n_pieces", 0) + len(batch)
        yield batch


def _track_size_and_checksum(chunks: Iterable[bytes], stats: dict) -> Iterator[bytes]:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        n_bytes += len(chunk)
        yield chunk
    stats.update(n_bytes=n_bytes, sha256=digest.hexdigest())
