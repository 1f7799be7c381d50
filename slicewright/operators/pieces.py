"""Task-side readers for *pieces*: rows that hold part of a file, either inline or by reference.

References are byte ranges ``location, start, length``. They can be grouped and sorted like
any other rows, without shuffling the file contents.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from slicewright.operators.batches import Batches, flat_map_rows, get_data_buffer
from slicewright.storage import READ_BYTES, TaskFiles

ContentReader = Callable[[Batches, TaskFiles], Iterable[bytes]]


def flat_map_with_files(
    df: DataFrame, map_fn: Callable[[TaskFiles, dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``flat_map_rows``, but also pass ``map_fn`` a ``TaskFiles`` for opening files."""
    files = TaskFiles.of(df.sparkSession)
    return flat_map_rows(df, lambda row: map_fn(files, row), schema)


def inline_content(pieces: Batches, _: TaskFiles) -> Iterator[bytes]:
    """Read the bytes or text stored inline in the ``content`` column."""
    return (get_data_buffer(batch["content"]) for batch in pieces)


def copied_bytes(pieces: Batches, files: TaskFiles) -> Iterator[bytes]:
    """Read byte ranges from their source files, unmodified."""
    for file, start, end in _open_ranges(pieces, files):
        for offset in range(start, end, READ_BYTES):
            yield _read_exactly(file, offset, min(offset + READ_BYTES, end))


def copied_lines(pieces: Batches, files: TaskFiles) -> Iterator[bytes]:
    """Read byte ranges of complete lines, normalized to UTF-8 with LF line endings."""
    return (
        normalize_to_lf_utf8(_read_exactly(*file_range))
        for file_range in _open_ranges(pieces, files)
    )


def normalize_to_lf_utf8(raw: bytes) -> bytes:
    """Normalize complete lines to valid UTF-8, each terminated by LF."""
    if b"\r" in raw:
        raw = raw.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    if not raw.isascii():
        raw = raw.decode(errors="replace").encode()
    return raw if raw.endswith(b"\n") or not raw else raw + b"\n"


def _open_ranges(
    pieces: Batches, files: TaskFiles
) -> Iterator[tuple[pa.NativeFile, int, int]]:
    ranges = (row for batch in pieces for row in batch.to_pylist())
    for location, rows in groupby(
        filter(itemgetter("length"), ranges), itemgetter("location")
    ):
        with files.open(location) as file:
            yield from (
                (file, row["start"], row["start"] + row["length"]) for row in rows
            )


def _read_exactly(file: pa.NativeFile, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start)
    if len(data) != end - start:
        raise OSError("a source file has become shorter since it was listed")
    return data
