"""Helpers for kernels that stream through Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 4 << 20


def extend_schema(df: DataFrame, fields: str) -> StructType:
    """Return the schema of ``df`` with the DDL-formatted ``fields`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(fields)])


def append_columns(batch: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    """Return ``batch`` with ``columns`` appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.column_names, *columns]
    )


def limit_batch_size(
    batches: Batches, column: str, limit: int = _BATCH_BYTES
) -> Batches:
    """Slice batches so that ``column`` holds at most ``limit`` bytes or elements, plus one row."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def group_start_mask(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag the first row and each row where ``columns`` change. Nulls compare equal."""
    is_start = np.arange(len(batch)) == 0
    for column in columns:
        is_start[pc.run_end_encode(batch[column]).run_ends.to_numpy()[:-1]] = True
    return is_start


def _slice_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        columns = [batch[key] for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(group_start_mask(batch, keys)).tolist(), len(batch)]
        ):
            yield tuple(column[start].as_py() for column in columns), batch[start:end]


def group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows by key without buffering whole groups. Null keys compare equal."""
    for key, slices in groupby(_slice_by_key(batches, keys), itemgetter(0)):
        yield key, map(itemgetter(1), slices)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Merge small batches to avoid a separate transfer for each small group."""
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def get_data_buffer(values: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    return data[int(offsets[values.offset]) : int(offsets[values.offset + len(values)])]


def rechunk_bytes(chunks: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Split a byte stream into chunks of ``chunk_bytes``. Always yields at least one chunk."""
    pending = bytearray()
    for chunk in chunks:
        pending += chunk
        while len(pending) > chunk_bytes:
            yield bytes(pending[:chunk_bytes])
            del pending[:chunk_bytes]
    yield bytes(pending)


def rows_to_batches(rows: Iterable[dict], schema: StructType) -> Batches:
    """Convert rows to batches of a few megabytes. Missing keys become null; unknown keys are ignored."""
    arrow_schema = to_arrow_schema(schema)
    pending, n_bytes = [], 0
    for row in rows:
        pending.append(row)
        n_bytes += sum(len(v) if hasattr(v, "__len__") else 32 for v in row.values())
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)
            pending, n_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. Keys are handled as in ``rows_to_batches``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Flat-map ``func`` with ``mapInArrow``, for rows that are expensive to process, such as file blocks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def map_partition(batches: Batches) -> Batches:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        return rows_to_batches(
            (result for row in input_rows for result in func(row)), schema
        )

    return df.mapInArrow(map_partition, schema)
