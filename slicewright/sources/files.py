"""Read plain files as DataFrames of listings, byte ranges, blocks and lines.

Spark's text and binary sources strip the BOM, skip empty files and names starting with ``_`` or
``.``, expose no byte offsets and can't split a file without line terminators. Byte-exact jobs can't
accept these limitations, so files are represented here as rows of byte ranges that tasks read independently.
"""

import hashlib
import math
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import tee
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicewright.functions.text import split_lines
from slicewright.operators.batches import Batches, rows_to_batches, create_local_df
from slicewright.operators.pieces import normalize_to_lf_utf8, flat_map_with_files
from slicewright.operators.sequences import Sequences
from slicewright.scratch import measured
from slicewright.session import min_task_count, get_segment_bytes, task_count
from slicewright.sources.remote import fetch_remote_files, create_dataframe_in_pages
from slicewright.storage import (
    OPEN_COST_BYTES,
    READ_BYTES,
    Entry,
    HadoopFolderLister,
    TaskFiles,
    entry_at,
    is_task_accessible,
    qualify_location,
    get_scheme,
)

Paths = str | Sequence[str]

UNREADABLE = "unreadable"

_LINE_END = re.compile(rb"\r\n?|\n")
_LOOK_AHEAD_BYTES = 1 << 14
_MAX_BLOCKS_PER_SEGMENT = 16
_FILE_STATUS_FIELDS = "kind string, n_bytes bigint, modified_ms bigint, inode string, stamp string, token bigint, error string"
_ENTRY_SCHEMA = f"name string, location string, {_FILE_STATUS_FIELDS}"
_TEXT_SCHEMA = "file string, start bigint, text string"

# Per-task listing budget, in entries. A task stops descending into subfolders once it is exceeded.
_WALK_ENTRIES = 1 << 17
# Cost of opening a folder, in entries, on a mounted file system and on a remote store.
_MOUNTED_FOLDER_ENTRIES = 2
_REQUEST_ENTRIES = 1000
# A single-task listing fans out when a level has at least this many folders.
_FOLDER_FAN_OUT_THRESHOLD = 16
# Kinds of control rows, which aren't entries: a folder deferred to other tasks, and the combined hash of older files.
_HANDED_ON, _OLDER = "handed on", "older"
_IS_ENTRY = f"kind NOT IN ('{_HANDED_ON}', '{_OLDER}')"


def hash_file_state(name: str, stamp: str, token: int | None) -> int:
    """Return a hash of a file's state. Hashes of multiple files are combined with XOR."""
    return int.from_bytes(
        hashlib.blake2s(f"{stamp}/{token}/{name}".encode(), digest_size=8).digest(),
        signed=True,
    )


def _iter_child_entries(
    folder: dict, children: Iterable[tuple[str, Entry]]
) -> Iterator[dict]:
    prefix, location = (posixpath.join(folder[key], "") for key in ("name", "location"))
    try:
        yield from (
            {"name": prefix + name, "location": location + name} | entry._asdict()
            for name, entry in children
        )
    except OSError as error:
        yield {**folder, "kind": UNREADABLE, "error": str(error)}


@dataclass
class _FolderWalker:
    """Lists a task's assigned folders and traverses their subfolders breadth-first within a work budget."""

    files: TaskFiles
    recursive: bool
    since: int | None
    is_alone: bool
    work: int = 0
    older_mark: int = 0

    def rows(self, roots: Iterable[dict]) -> Iterator[dict]:
        next_level = []
        for folder in roots:
            yield from self._listed(folder, next_level)
        while next_level:
            level, next_level = next_level, []
            should_fan_out = self.is_alone and len(level) >= _FOLDER_FAN_OUT_THRESHOLD
            for folder in level:
                yield from (
                    [folder]
                    if should_fan_out or self.work > _WALK_ENTRIES
                    else self._listed(folder, next_level)
                )
        if self.older_mark:
            yield {"kind": _OLDER, "token": self.older_mark}

    def _listed(self, folder: dict, next_level: list[dict]) -> Iterator[dict]:
        self.work += (
            _MOUNTED_FOLDER_ENTRIES
            if get_scheme(folder["location"]) == "file"
            else _REQUEST_ENTRIES
        )
        for row in _iter_child_entries(folder, self._without_older(folder)):
            if row["kind"] != "folder" or self.since is None:
                yield row
            if row["kind"] == "folder" and self.recursive:
                next_level.append(
                    {
                        "name": row["name"],
                        "location": row["location"],
                        "kind": _HANDED_ON,
                    }
                )
                if self.work > _WALK_ENTRIES:
                    yield next_level.pop()

    def _without_older(self, folder: dict) -> Iterator[tuple[str, Entry]]:
        prefix = posixpath.join(folder["name"], "")
        for name, entry in self.files.below(folder["location"]):
            self.work += 1
            if self.since is None or entry.token is None or entry.token >= self.since:
                yield name, entry
            else:
                self.older_mark ^= hash_file_state(
                    prefix + name, entry.stamp, entry.token
                )


def _list_on_executors(
    folders: DataFrame, n_folders: int, recursive: bool, since: int | None
) -> DataFrame:
    spark = folders.sparkSession
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    create_walker = partial(
        _FolderWalker, TaskFiles.of(spark), recursive, since, n_folders == 1
    )

    def list_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            create_walker().rows(row for batch in batches for row in batch.to_pylist()),
            schema,
        )

    if n_folders > 1:
        folders = folders.repartition(
            min(n_folders, min_task_count(spark, n_folders * OPEN_COST_BYTES))
        )
    return folders.mapInArrow(list_partition, schema)


def _list_on_driver(folders: DataFrame) -> DataFrame:
    """List folders on the driver, for stores that are only accessible through Hadoop."""
    spark = folders.sparkSession
    parents, folders_to_list = tee(row.asDict() for row in folders.toLocalIterator())
    listings = HadoopFolderLister(spark).below_each(
        folder["location"] for folder in folders_to_list
    )
    entries = (
        entry
        for folder, children in zip(parents, listings)
        for entry in _iter_child_entries(folder, children)
    )
    return create_dataframe_in_pages(spark, entries, _ENTRY_SCHEMA)


class Listing(NamedTuple):
    """A DataFrame of ``name``, ``location`` and the ``Entry`` fields, with summary statistics.

    ``name`` is relative to the listed folder. For multiple paths, or a single path that isn't a folder, it is
    relative to their common parent. ``fingerprint`` changes whenever a file does. ``is_direct`` indicates
    whether tasks can open the locations directly. ``older_mark`` is the combined state hash of the omitted files.
    """

    entries: DataFrame
    n_entries: int
    n_bytes: int
    largest: int
    missing: str | None
    error: str | None
    fingerprint: str
    is_direct: bool
    older_mark: int = 0

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        paths: Paths,
        *,
        recursive: bool = True,
        strict: bool = True,
        since: int | None = None,
    ) -> Self:
        """Eagerly look up ``paths`` and list the folders among them, covering several levels per Spark job.

        Only folders are passed to the next job, so file rows are never shuffled. A folder that can't be
        listed raises ``OSError`` if ``strict``; otherwise it gets an additional entry of kind ``unreadable``.

        With ``since``, tasks omit folder rows and files whose token is less than ``since``. Those files
        contribute to no statistic except ``older_mark``; see ``hash_file_state``.
        """
        locations = sorted(
            {
                qualify_location(spark, p)
                for p in ([paths] if isinstance(paths, str) else paths)
            }
        )
        is_direct = all(is_task_accessible(spark, location) for location in locations)
        prefix_len = len(posixpath.commonprefix(locations).rpartition("/")[0])
        inputs = [
            {"name": loc[prefix_len:].lstrip("/"), "location": loc}
            | entry_at(spark, loc)._asdict()
            for loc in locations
        ]
        roots = [
            {**entry, "name": entry["name"] * (len(inputs) > 1)}
            for entry in inputs
            if entry["kind"] == "folder"
        ]
        non_folders = [entry for entry in inputs if entry["kind"] != "folder"]
        sizes = [entry["n_bytes"] or 0 for entry in non_folders]
        missing = next(
            (entry["location"] for entry in non_folders if entry["kind"] == "missing"),
            None,
        )
        levels = [
            (
                create_local_df(spark, non_folders, _ENTRY_SCHEMA),
                len(non_folders),
                sum(sizes),
                max(sizes, default=0),
                None,
            )
        ]

        folders = roots and create_local_df(
            spark, roots, "name string, location string"
        )
        n_folders = len(roots)
        is_pending = f"kind = '{_HANDED_ON if is_direct else 'folder'}' AND {recursive}"
        state_hash = 0
        older_hash = 0
        while n_folders:
            listed_df, metrics = measured(
                (
                    _list_on_executors(folders, n_folders, recursive, since)
                    if is_direct
                    else _list_on_driver(folders)
                ),
                n_entries=F.expr(f"count_if({_IS_ENTRY})"),
                n_bytes=F.expr("zeroifnull(sum(n_bytes))"),
                largest=F.expr("zeroifnull(max(n_bytes))"),
                error=F.expr("min(error)"),
                mark=F.expr(
                    f"bit_xor(if({_IS_ENTRY}, xxhash64(name, location, stamp, token), 0))"
                ),
                older_mark=F.expr(f"bit_xor(if(kind = '{_OLDER}', token, 0))"),
                n_folders=F.expr(f"count_if({is_pending})"),
            )
            if strict and metrics["error"] is not None:
                raise OSError(metrics["error"])
            folders = listed_df.where(is_pending).selectExpr("name", "location")
            n_folders = metrics["n_folders"]
            state_hash = state_hash ^ (metrics["mark"] or 0)
            older_hash = older_hash ^ (metrics["older_mark"] or 0)
            levels.append(
                (
                    listed_df.where(_IS_ENTRY),
                    *map(metrics.get, ("n_entries", "n_bytes", "largest", "error")),
                )
            )

        entries, counts, totals, max_sizes, errors = zip(*levels)
        entries = reduce(DataFrame.union, entries)
        error = next(filter(None, errors), None)
        # Deduplicate, since one input path may be nested under another.
        entries = (
            entries.dropDuplicates(["location", "kind"])
            if roots and len(inputs) > 1
            else entries
        )
        fingerprint = repr((non_folders, state_hash))
        return cls(
            entries,
            sum(counts),
            sum(totals),
            max(max_sizes),
            missing,
            error,
            fingerprint,
            is_direct,
            older_hash,
        )

    def openable(self, entries: DataFrame) -> DataFrame:
        """Return ``entries`` with a task-accessible ``location``, using ``fetch_remote_files`` if necessary."""
        return (
            entries.withColumn("source", F.col("location"))
            if self.is_direct
            else fetch_remote_files(entries)
        )

    def task_count(self) -> int:
        return estimate_read_tasks(
            self.entries.sparkSession, self.n_entries, self.n_bytes
        )


def estimate_read_tasks(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Estimate the number of tasks needed to read ``n_files`` files totaling ``n_bytes``."""
    n_blocks = max(n_files + n_bytes // get_segment_bytes(spark), 1)
    return min(n_blocks, task_count(spark, n_bytes + n_files * OPEN_COST_BYTES))


def list_paths(
    spark: SparkSession, paths: Paths, *, recursive: bool = True
) -> DataFrame:
    """Return ``name, location, kind, n_bytes, modified_ms`` for each entry in the ``Listing`` of ``paths``."""
    entries = Listing.of(spark, paths, recursive=recursive).entries
    return entries.select("name", "location", "kind", "n_bytes", "modified_ms")


def add_file_status(df: DataFrame, is_direct: bool) -> DataFrame:
    """Add the ``Entry`` fields for each ``location``, or an ``error`` if lookup fails. A null location counts as missing."""

    def add_status(get_entry: Callable[[str], Entry], row: dict) -> dict:
        try:
            return (
                row
                | (
                    get_entry(row["location"]) if row["location"] else Entry("missing")
                )._asdict()
            )
        except OSError as error:
            return {**row, "kind": UNREADABLE, "error": str(error)}

    spark = df.sparkSession
    schema = f"{df.schema.toDDL()}, {_FILE_STATUS_FIELDS}"
    if is_direct:
        return flat_map_with_files(
            df.repartition(task_count(spark)),
            lambda files, row: [add_status(files.entry, row)],
            schema,
        )
    status_rows = (
        add_status(partial(entry_at, spark), row.asDict())
        for row in df.toLocalIterator()
    )
    return create_dataframe_in_pages(spark, status_rows, schema)


@dataclass(frozen=True)
class FileSet:
    """A set of regular files (``name, location, n_bytes``), listed once so that every pass sees the same files."""

    listing: DataFrame
    n_bytes: int
    largest: int
    n_tasks: int
    fingerprint: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, paths: Paths) -> Self:
        """List the files at or under ``paths``, on any file system available to the session.

        Raises ``FileNotFoundError`` if a path is missing. The ``source`` column holds each file's original location.
        """
        listing = Listing.of(spark, paths)
        if listing.missing:
            raise FileNotFoundError(listing.missing)
        files = listing.openable(listing.entries.where(F.col("kind") == "file"))
        if not listing.is_direct and (
            failed_row := files.where(F.col("error").isNotNull()).first()
        ):
            raise OSError(failed_row.error)
        return cls(
            files,
            listing.n_bytes,
            listing.largest,
            listing.task_count(),
            listing.fingerprint,
        )

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        """Create a file set from a DataFrame of files. The result has no fingerprint."""
        size_aggs = {
            "n_bytes": F.zeroifnull(F.sum("n_bytes")),
            "largest": F.zeroifnull(F.max("n_bytes")),
        }
        files, metrics = measured(files, n_files=F.count("*"), **size_aggs)
        n_tasks = estimate_read_tasks(
            files.sparkSession, metrics["n_files"], metrics["n_bytes"]
        )
        return cls(files, metrics["n_bytes"], metrics["largest"], n_tasks)

    def blocks(self) -> Sequences:
        """Return each ``file`` as ordered byte ranges (``location, start, length``) without reading any content."""
        return replace(
            self._in_block_order(self._ranges(), per_segment=1), n_tasks=self.n_tasks
        )

    def lines(self) -> DataFrame:
        """Read the files as ``file, line_pos, line`` rows. ``line_pos`` increases within a file but isn't consecutive.

        Lines end with LF, CR or CRLF. Invalid UTF-8 is replaced with U+FFFD, and a BOM is preserved.
        """

        def read_block(files: TaskFiles, row: dict) -> Iterator[dict]:
            with files.open(row["location"]) as file:
                start, raw = read_complete_lines(
                    file, row["start"], row["start"] + row["length"], row["n_bytes"]
                )
            yield {
                "file": row["file"],
                "start": start,
                "text": normalize_to_lf_utf8(raw),
            }

        return _explode_lines(
            flat_map_with_files(self._ranges(), read_block, _TEXT_SCHEMA)
        )

    def last_lines(self, min_lines: int) -> DataFrame:
        """Like ``lines``, but read backward from the end of each file, stopping after at least ``min_lines`` lines."""

        def read_tail(files: TaskFiles, row: dict) -> Iterator[dict]:
            end = row["n_bytes"]
            step = _LOOK_AHEAD_BYTES
            n_lines = 0
            with files.open(row["location"]) as file:
                while end > 0 and n_lines < min_lines:
                    start, raw = read_complete_lines(
                        file, max(end - step, 0), end, row["n_bytes"]
                    )
                    text = normalize_to_lf_utf8(raw)
                    yield {"file": row["name"], "start": start, "text": text}
                    end, step, n_lines = (
                        end - step,
                        min(2 * step, READ_BYTES),
                        n_lines + text.count(b"\n"),
                    )

        return _explode_lines(
            flat_map_with_files(
                self.listing.repartition(self.n_tasks), read_tail, _TEXT_SCHEMA
            )
        )

    def line_runs(self, *, header: bool, partition_bytes: int = 0) -> Sequences:
        """Return each file's line lengths, without the text, as one run per block.

        ``sizes`` holds the byte lengths after normalizing to UTF-8 with LF, and ``spans`` the raw byte
        lengths in the file, beginning at ``start``. With ``header``, the first line is excluded and reported
        in ``header_size`` and ``header_span``. Segments are sized to hold several partitions of
        ``partition_bytes``, which keeps their summaries small.
        """

        def measure_lines(files: TaskFiles, row: dict) -> Iterator[dict]:
            with files.open(row["location"]) as file:
                header_line = (
                    read_complete_lines(file, 0, 1, row["n_bytes"])[1]
                    if header
                    else b""
                )
                begin = max(row["start"], len(header_line))
                start, raw = read_complete_lines(
                    file, begin, row["start"] + row["length"], row["n_bytes"]
                )
            if raw:
                text = normalize_to_lf_utf8(raw)
                spans = line_lengths(raw)
                yield {
                    **row,
                    "start": start,
                    "header_size": len(normalize_to_lf_utf8(header_line)),
                    "header_span": len(header_line),
                    "sizes": spans if text == raw else line_lengths(text),
                    "spans": spans,
                }

        schema = """file string, location string, block_no bigint, start bigint,
            header_size bigint, header_span bigint, sizes array<int>, spans array<int>"""
        lengths_df = flat_map_with_files(self._ranges(), measure_lines, schema)
        blocks_per_segment = (
            8 * partition_bytes // get_segment_bytes(lengths_df.sparkSession)
        )
        runs = self._in_block_order(
            lengths_df, min(max(blocks_per_segment, 1), _MAX_BLOCKS_PER_SEGMENT)
        )
        return runs.then(runs.rows)

    def _ranges(self) -> DataFrame:
        return plan_byte_ranges(self.listing, self.n_tasks)

    def _in_block_order(self, df: DataFrame, per_segment: int) -> Sequences:
        n_blocks = math.ceil(self.largest / get_segment_bytes(df.sparkSession))
        if n_blocks <= 1:
            return Sequences(df, ["file"])
        return Sequences.of_numbered(df, ["file"], "block_no", n_blocks, per_segment)


def is_unchanged_since_listing(files: TaskFiles, row: dict) -> bool:
    """Return whether a file from ``Listing.openable`` is unchanged since it was listed. Always true for fetched copies."""
    if row["location"] != row["source"]:
        return True
    current = files.entry(row["location"])
    return current.stamp == row["stamp"] and row["token"] in (None, current.token)


def plan_byte_ranges(
    listing: DataFrame, n_tasks: int, block_bytes: int | None = None
) -> DataFrame:
    """Split the listed files into blocks and distribute them across tasks. An empty file yields one empty block."""
    block_size = block_bytes or get_segment_bytes(listing.sparkSession)
    n_bytes = F.zeroifnull("n_bytes")
    last_block = F.greatest(F.ceil(n_bytes / block_size) - 1, F.lit(0))
    ranges = (
        listing.withColumnRenamed("name", "file")
        .withColumn("block_no", F.explode(F.sequence(F.lit(0), last_block)))
        .withColumn("start", F.col("block_no") * block_size)
        .withColumn("length", F.least(F.lit(block_size), n_bytes - F.col("start")))
    )
    return ranges.repartition(n_tasks) if n_tasks > 1 else ranges


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Add ``content`` or a read ``error`` to each ``location, start, length`` row. Rows with an error pass through."""

    def read_range(files: TaskFiles, row: dict) -> list[dict]:
        if row.get("error"):
            return [row]
        try:
            with files.open(row["location"]) as file:
                return [{**row, "content": file.read_at(row["length"], row["start"])}]
        except OSError as error:
            return [{**row, "error": str(error)}]

    return flat_map_with_files(
        ranges,
        read_range,
        f"{ranges.drop('error').schema.toDDL()}, content binary, error string",
    )


def _explode_lines(text_df: DataFrame) -> DataFrame:
    lines = text_df.select(
        "file", "start", F.posexplode(split_lines(F.col("text"))).alias("n", "line")
    )
    return lines.select("file", (F.col("start") + F.col("n")).alias("line_pos"), "line")


def line_lengths(raw: bytes) -> np.ndarray:
    """Return the byte length of each line, including its terminator. ``raw`` must hold complete lines."""
    data = np.frombuffer(raw, np.uint8)
    is_line_end = data == ord("\n")
    if b"\r" in raw:
        is_line_end[:-1] |= (data[:-1] == ord("\r")) & ~is_line_end[1:]
    is_line_end[-1] = True
    return np.diff(np.flatnonzero(is_line_end), prepend=-1).astype(np.int32)


def read_complete_lines(
    file: pa.NativeFile, begin: int, end: int, file_size: int, origin: int = 0
) -> tuple[int, bytes]:
    """Read the lines that start in ``[begin, end)``, and return the first line's offset and the bytes read.

    ``file_size`` is the size at listing time; data appended since is ignored. ``origin`` is a known line start offset.
    """

    def find_line_start(offset: int, limit: int) -> int:
        while origin < offset < limit:
            buffer = file.read_at(_LOOK_AHEAD_BYTES + 1, offset - 1)
            match = _LINE_END.search(buffer)
            if match and match.start() < _LOOK_AHEAD_BYTES:
                return offset - 1 + match.end()
            offset += _LOOK_AHEAD_BYTES
        return offset

    start = find_line_start(begin, end)
    if start >= min(end, file_size):
        return start, b""
    return start, file.read_at(
        min(find_line_start(end, file_size), file_size) - start, start
    )
