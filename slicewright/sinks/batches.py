"""Parquet tables that append one ``batch=N`` partition per streaming batch.

Each batch is written to a hidden staging folder, and all of its tables are committed in a single rename.
Appending a batch, or checking whether a replayed one already exists, needs no file listing or rewrite.
"""

import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.scratch import measured, write_table
from slicewright.storage import OwnFolder, literal, get_file_status

_FAN_IN = 8


class _EmptyBatchError(Exception):
    """Raised to abort the commit of an empty batch."""


def batch_folder(target: str, batch_id: int) -> str:
    return f"{target}/batch={batch_id}"


def has_batch(spark: SparkSession, target: str, batch_id: int) -> bool:
    return get_file_status(spark, batch_folder(target, batch_id)) is not None


def count_batches(spark: SparkSession, target: str) -> int:
    """Count the committed batches using exponential search, in O(log n) lookups."""
    upper_bound = 1
    while has_batch(spark, target, upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1),
        True,
        upper_bound // 2,
        key=lambda n: not has_batch(spark, target, n),
    )


@contextmanager
def appearing_whole(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden staging folder, renamed to the new path ``location`` on success and deleted on failure."""
    staging_folder = OwnFolder(
        spark, f"{posixpath.dirname(location)}/_writing-{uuid.uuid4().hex}"
    )
    try:
        yield staging_folder.location
        staging_folder.rename(location)
    except BaseException:
        staging_folder.remove()
        raise


def read_batches(
    spark: SparkSession, target: str, table_name: str, schema: str
) -> DataFrame:
    """Read ``table_name`` across all batches. Batch IDs start at 0."""
    if not has_batch(spark, target, 0):
        return spark.read.schema(schema).parquet()
    return spark.read.schema(schema).parquet(f"{literal(target)}/batch=*/{table_name}")


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table to which each batch appends its own rows.

    ``merge`` reduces rows of ``schema`` to one per key and must return the same result however the rows
    are batched. Compaction is tiered: every eight batches are also stored as one merged folder, as are
    every eight of those, and so on. The number of folders a reader opens is therefore logarithmic in
    the batch count. Only one writer at a time is supported.
    """

    spark: SparkSession
    target: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def add(
        self, rows: DataFrame, batch_id: int | None = None, **side_tables: DataFrame
    ) -> None:
        """Append the next batch and any ``side_tables``, such as a quarantine table, in one commit."""
        batch_id = (
            count_batches(self.spark, self.target) if batch_id is None else batch_id
        )
        with self._new_batch(batch_id) as folder:
            for name, df in {"rows": self.merge(rows), **side_tables}.items():
                write_table(df, f"{folder}/{name}")

    def add_if_any(self, rows: DataFrame, batch_id: int) -> None:
        """Append the next batch unless it is empty. ``rows`` is evaluated only once."""
        with suppress(_EmptyBatchError), self._new_batch(batch_id) as folder:
            _, metrics = measured(
                self.merge(rows),
                partial(write_table, folder=f"{folder}/rows"),
                n=F.count("*"),
            )
            if not metrics["n"]:
                raise _EmptyBatchError

    def read(self) -> DataFrame:
        return self.merge(self.unmerged(count_batches(self.spark, self.target)))

    def unmerged(self, n_batches: int) -> DataFrame:
        """Read the stored rows of the first ``n_batches`` batches without the final ``merge``. Needs no shuffle."""
        return self._stored(_aligned_batch_ranges(n_batches))

    def compact(self) -> None:
        """Run pending compactions. ``add`` does this too, so call it only to recover from an interrupted run."""
        for batch_range in _aligned_batch_ranges(
            count_batches(self.spark, self.target)
        ):
            if not self._is_stored(batch_range):
                with appearing_whole(self.spark, self._folder(batch_range)) as folder:
                    write_table(
                        self.merge(self._stored([batch_range])), f"{folder}/rows"
                    )

    def side_table(self, name: str, schema: str) -> DataFrame:
        """Read the side table ``name`` across all committed batches."""
        return read_batches(self.spark, self.target, name, schema)

    @contextmanager
    def _new_batch(self, batch_id: int) -> Iterator[str]:
        with appearing_whole(self.spark, batch_folder(self.target, batch_id)) as folder:
            yield folder
        if (batch_id + 1) % _FAN_IN == 0:
            self.compact()

    def _folder(self, batch_range: range) -> str:
        if len(batch_range) == 1:
            return batch_folder(self.target, batch_range[0])
        return f"{self.target}/merged={batch_range[0]}-{batch_range[-1]}"

    def _is_stored(self, batch_range: range) -> bool:
        return (
            len(batch_range) == 1
            or get_file_status(self.spark, self._folder(batch_range)) is not None
        )

    def _covering(self, batch_ranges: Iterable[range]) -> Iterator[str]:
        for batch_range in batch_ranges:
            if self._is_stored(batch_range):
                yield self._folder(batch_range)
            else:
                step = len(batch_range) // _FAN_IN
                yield from self._covering(
                    range(start, start + step) for start in batch_range[::step]
                )

    def _stored(self, batch_ranges: Iterable[range]) -> DataFrame:
        folders = (f"{literal(folder)}/rows" for folder in self._covering(batch_ranges))
        return self.spark.read.schema(self.schema).parquet(*folders)


def latest_by(order_col: str, key_cols: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that keeps the row with the highest ``order_col`` for each key."""

    def get_latest_records(rows: DataFrame) -> DataFrame:
        latest_record = F.max_by(
            F.struct(*rows.drop(*key_cols).columns), order_col
        ).alias("latest")
        return rows.groupBy(key_cols).agg(latest_record).select(*key_cols, "latest.*")

    return get_latest_records


def _aligned_batch_ranges(n_batches: int) -> Iterator[range]:
    """Yield the fewest aligned ranges covering all batches, latest first. Lengths are powers of the fan-in."""
    length = 1
    while n_batches:
        if n_batches % (length * _FAN_IN):
            n_batches -= length
            yield range(n_batches, n_batches + length)
        else:
            length *= _FAN_IN
