"""Skew-resistant window aggregates and ordered scans over groups of any size.

A *sequence* is the totally ordered set of rows for one key, such as the lines of a file. A window
function would process each sequence in a single task. ``Sequences`` computes their sizes first and
splits the long ones into *segments*: contiguous ranges of bounded size. Processing has three steps:

1. reduce each segment to a small summary, in parallel;
2. compute each segment's start state from the summaries of all preceding segments;
3. process each segment from its start state, in parallel.

The start state is shuffled with its segment as one extra row, which avoids a join. Short
sequences skip the first two steps, and if all are short the plan is a plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, chain, tee
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from slicewright.operators.batches import (
    Batches,
    coalesce_batches,
    extend_schema,
    group_batches,
)
from slicewright.operators.lookup import SizedTable, lookup, estimate_row_bytes
from slicewright.scratch import checkpoint, materialize, measured
from slicewright.session import get_segment_bytes, segment_rows

SEGMENT_COL = "_segment"
FIRST_POS_COL = "_first"

_FAN_IN = 64
_MAX_GAP_FACTOR = 16
_MAX_RANGES = 100_000
_MIN_KEYLESS_SEGMENTS = 8

RunningAggregate = tuple[Callable[[Column], Column], Column]
ScanKernel = Callable[[Batches, np.ndarray], Batches]


class Fold(NamedTuple):
    """An aggregation that advances a sequential scan's state across a segment without running the scan.

    Summaries and states are int64 matrices of the same width. ``summarize`` receives ``columns`` of one
    segment. ``combine`` must be associative; a state is ``initial`` combined with summaries.
    """

    columns: tuple[str, ...]
    initial: np.ndarray
    summarize: Callable[[Batches], np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def decode(self, scalar: pa.Scalar) -> np.ndarray:
        return np.frombuffer(scalar.as_py(), np.int64).reshape(
            -1, self.initial.shape[1]
        )


def all_fit_one_segment(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether each key's rows fit in a single segment. Reads only the key columns."""
    counts_df = rows.groupBy(*keys).count()
    return counts_df.where(F.col("count") > segment_rows(rows.sparkSession)).isEmpty()


def compute_extents(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_bytes: Column | None = None,
) -> DataFrame:
    """Return per-sequence statistics for segmentation. With one ``order`` column, ``FIRST_POS_COL`` is its minimum."""
    aggregates = {"_n_rows": F.count("*")}
    if len(order) == 1:
        aggregates |= {FIRST_POS_COL: F.min(order[0]), "_last": F.max(order[0])}
    if n_bytes is not None:
        aggregates |= {"_n_bytes": F.sum(n_bytes), "_heaviest": F.max(n_bytes)}
    return rows.groupBy(*keys).agg(*(c.alias(name) for name, c in aggregates.items()))


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and ordered by ``order``, which must have no ties within a key.

    If ``n_segments`` is greater than 1, ``rows`` includes ``SEGMENT_COL``: an index below
    ``n_segments`` that is non-decreasing within a long sequence and null throughout a short one.
    Without ``order``, every sequence is a single row. ``n_tasks`` sets the parallelism for scans that
    are more expensive than their input size suggests. ``totals`` holds the sums checkpointed by ``totalled``.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str] = ()
    n_segments: int = 1
    n_tasks: int | None = None
    totals: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        n_bytes: Column | None = None,
        within: DataFrame | None = None,
        extents: DataFrame | None = None,
    ) -> Self:
        """Compute sequence sizes and split long sequences into segments. Triggers a Spark job.

        ``n_bytes`` is the size of each row, for inputs with large rows. ``within`` is a cheaper DataFrame
        whose row counts, grouped by whichever ``keys`` it contains, are an upper bound for ``rows``. It is
        checked first so that expensive rows are computed only once. Pass a materialized result of
        ``compute_extents`` as ``extents`` to avoid recomputing the statistics.
        """
        if within is not None:
            if keys and all_fit_one_segment(
                within, [key for key in keys if key in within.columns]
            ):
                return cls(rows, keys, order)
            rows = materialize(rows)

        extents = (
            compute_extents(rows, keys, order, n_bytes) if extents is None else extents
        )
        sequences, fits_byte_limit = cls._by_position(rows, keys, order, extents)
        return (
            sequences
            if n_bytes is None or fits_byte_limit
            else sequences._within_byte_bound(n_bytes)
        )

    @classmethod
    def _by_position(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        extents: DataFrame,
    ) -> tuple[Self, bool]:
        """Split long sequences into segments with roughly equal row counts.

        Also return whether the segments are known to fit the byte limit, which saves a pass to compute their sizes.
        """
        long_sequences_df = _find_long_sequences(extents, keys)
        long_sequences_df, stats = measured(
            long_sequences_df,
            size=F.sum(estimate_row_bytes(long_sequences_df)),
            most=F.max("_n_segments"),
            total=F.sum("_n_segments"),
            dense=F.bool_and(F.col("_width").isNotNull()),
            light=F.bool_and("_is_light"),
            first=F.min("_first"),
            width=F.max("_width"),
        )
        if not stats["most"]:
            return cls(rows, keys, order), True
        if keys:
            tagged_df = lookup(rows, SizedTable(long_sequences_df, stats["size"]), keys)
        else:
            column_to_stat = {
                "_n_segments": "most",
                "_first": "first",
                "_width": "width",
            }
            tagged_df = rows.withColumns(
                {c: F.lit(stats[name]) for c, name in column_to_stat.items()}
            )

        if stats["dense"]:
            segment_id = F.expr(f"(`{order[0]}` - _first) div _width").alias(
                SEGMENT_COL
            )
            return cls(
                tagged_df.select(*rows.columns, segment_id), keys, order, stats["most"]
            ), bool(stats["light"])

        # Range boundaries are sampled and may change on recomputation, so materialize the result before use.
        n_ranges = min(stats["total"], _MAX_RANGES)
        is_long = F.col("_n_segments").isNotNull()
        long_df = (
            tagged_df.where(is_long)
            .select(rows.columns)
            .repartitionByRange(n_ranges, *keys, *order)
        )
        long_df = materialize(
            long_df.withColumn(SEGMENT_COL, F.spark_partition_id().cast("long"))
        )
        short_df = tagged_df.where(~is_long).select(rows.columns)
        return (
            cls(
                long_df.unionByName(short_df, allowMissingColumns=True),
                keys,
                order,
                n_ranges,
            ),
            False,
        )

    def _within_byte_bound(self, n_bytes: Column) -> Self:
        """If any segment exceeds the byte limit, also split wherever the cumulative size crosses a multiple of it."""
        byte_limit = get_segment_bytes(self.rows.sparkSession)
        sizes_df = self.rows.groupBy(self.segment_keys).agg(
            F.sum(n_bytes).alias("_bytes")
        )
        max_segment_bytes, total_bytes = sizes_df.agg(
            F.max("_bytes"), F.sum("_bytes")
        ).first()
        if (max_segment_bytes or 0) <= byte_limit:
            return self
        offsets_df = self.sums_before(_offset=n_bytes)
        split_df = offsets_df.withColumn(
            SEGMENT_COL, F.expr(f"{SEGMENT_COL} + _offset div {byte_limit}")
        ).drop("_offset")
        return replace(
            self,
            rows=materialize(split_df),
            n_segments=self.n_segments + total_bytes // byte_limit,
        )

    @classmethod
    def of_numbered(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        index_col: str,
        upper_bound: int,
        rows_per_segment: int,
    ) -> Self:
        """Build sequences ordered by ``index_col``, with values in ``[0, upper_bound)``, without computing statistics."""
        if upper_bound <= rows_per_segment:
            return cls(rows, keys, [index_col])
        segmented_df = rows.withColumn(
            SEGMENT_COL, F.expr(f"`{index_col}` div {rows_per_segment}")
        )
        return cls(
            segmented_df, keys, [index_col], math.ceil(upper_bound / rows_per_segment)
        )

    @property
    def segmented(self) -> bool:
        return self.n_segments > 1

    @property
    def segment_keys(self) -> list[str]:
        """The columns that identify a segment."""
        return [*self.keys, SEGMENT_COL] if self.segmented else [*self.keys]

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy that uses ``rows``, a cheap filter or projection of ``self.rows``."""
        return replace(self, rows=rows, totals=None)

    def then(self, rows: DataFrame) -> Self:
        """Like ``with_rows``, for expensive transformations. Materializes segmented rows to avoid recomputation."""
        return self.with_rows(materialize(rows) if self.segmented else rows)

    def totalled(self, **values: Column) -> Self:
        """Checkpoint per-segment totals in one pass, for reuse by ``numbered`` and ``sums_before(**values)``."""
        if not self.segmented:
            return self
        sums = {name: F.sum(value) for name, value in values.items()}
        return replace(
            self,
            totals=checkpoint(self._per_segment({"_n_rows": F.count("*"), **sums})),
        )

    def overall(self, known: SizedTable | None = None, /, **aggregates: Column) -> Self:
        """Add whole-sequence aggregates to every row.

        Segmented input needs an extra pass unless ``known`` provides precomputed aggregates for every key.
        """
        if not self.segmented:
            window = Window.partitionBy(*self.keys)
            return self.with_rows(
                self.rows.withColumns(
                    {name: c.over(window) for name, c in aggregates.items()}
                )
            )
        aggregates_df = self.rows.groupBy(*self.keys).agg(
            *(c.alias(name) for name, c in aggregates.items())
        )
        return self.with_rows(lookup(self.rows, known or aggregates_df, self.keys))

    def before(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates over the preceding rows. The first row of each sequence gets null.

        Pass each as ``name=(function, column)``, where the function is ``F.sum``, ``F.min`` or ``F.max``.
        """
        return self._running(F.asc, aggregates)

    def after(self, **aggregates: RunningAggregate) -> DataFrame:
        """Like ``before``, but aggregate over the following rows."""
        return self._running(F.desc, aggregates)

    def sums_before(self, **values: Column) -> DataFrame:
        """Add exclusive prefix sums of ``values``. The first row of each sequence gets 0."""
        sums_df = self.before(
            **{name: (F.sum, value) for name, value in values.items()}
        )
        return sums_df.fillna(0, list(values))

    def numbered(self, output_col: str) -> DataFrame:
        """Add consecutive zero-based row numbers within each sequence."""
        counts_df = (
            None
            if self.totals is None
            else self.totals.withColumn(output_col, F.col("_n_rows"))
        )
        return replace(self, totals=counts_df).sums_before(**{output_col: F.lit(1)})

    def with_previous(self, output_col: str, *columns: str) -> DataFrame:
        """Add a struct with the order columns and ``columns`` of the previous row."""
        return self.before(**{output_col: (F.max, F.struct(*self.order, *columns))})

    def with_next(self, output_col: str, *columns: str) -> DataFrame:
        """Add a struct with the order columns and ``columns`` of the next row."""
        return self.after(**{output_col: (F.min, F.struct(*self.order, *columns))})

    def _running(
        self,
        direction: Callable[[str], Column],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        rows = self.rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        agg_exprs = {
            name: agg_fn(F.col(name)) for name, (agg_fn, _) in aggregates.items()
        }
        order = [direction(column) for column in self.order]

        def apply_window(
            df: DataFrame, keys: Sequence[str], order_by: list[Column]
        ) -> DataFrame:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns(
                {name: c.over(window) for name, c in agg_exprs.items()}
            )

        if not self.segmented:
            return apply_window(rows, self.keys, order)
        precomputed_cols = [] if self.totals is None else self.totals.columns
        if all(
            agg_fn is F.sum and name in precomputed_cols
            for name, (agg_fn, _) in aggregates.items()
        ):
            totals_df = self.totals.select(*self.segment_keys, *aggregates)
        else:
            totals_df = self.with_rows(rows)._per_segment(agg_exprs)
        carry_df = apply_window(totals_df, self.keys, [direction(SEGMENT_COL)])
        combined_df = rows.unionByName(
            carry_df.withColumn("_carry", F.lit(True)), allowMissingColumns=True
        )
        combined_df = apply_window(
            combined_df, self.segment_keys, [F.desc("_carry"), *order]
        )
        return combined_df.where(F.col("_carry").isNull()).drop("_carry")

    def _per_segment(self, aggregates: dict[str, Column]) -> DataFrame:
        segmented_df = self.rows.where(F.col(SEGMENT_COL).isNotNull())
        return segmented_df.groupBy(self.segment_keys).agg(
            *(c.alias(name) for name, c in aggregates.items())
        )

    def scan(
        self,
        fold: Fold,
        kernel: ScanKernel,
        schema: StructType,
        states_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``kernel(batches, state)`` over every segment's rows, in order.

        ``state`` is the result of applying ``fold`` to the sequence's preceding segments. If it can be computed
        more cheaply, pass ``states_df`` with the ``segment_keys`` of the long sequences and a binary ``_state``.
        """
        rows = self.rows
        keys = self.segment_keys
        is_segmented = self.segmented
        order = list(self.order)
        if is_segmented:
            states_df = self._entry_states(fold) if states_df is None else states_df
            rows = rows.unionByName(states_df, allowMissingColumns=True)
            order.insert(0, F.col("_state").isNull())

        def scan_segments(batches: Batches) -> Batches:
            for key, segment in group_batches(batches, keys):
                state = fold.initial
                if is_segmented:
                    if key[-1] is not None:
                        first_batch = next(segment)
                        state, segment = fold.decode(first_batch["_state"][0]), chain(
                            [first_batch[1:]], segment
                        )
                    segment = (
                        batch.drop_columns("_state") for batch in segment if len(batch)
                    )
                yield from kernel(segment, state)

        sorted_df = self._by_segment(rows, order)
        return sorted_df.mapInArrow(
            lambda batches: coalesce_batches(scan_segments(batches)), schema
        )

    def _entry_states(self, fold: Fold) -> DataFrame:
        """Compute the scan's start state for each segment of a long sequence.

        The summaries are scanned recursively as sequences. This forms an aggregation tree in which
        no task processes more than ``_FAN_IN`` summaries, regardless of input size.
        """
        summaries_df = self.summaries(fold).withColumnRenamed(SEGMENT_COL, "_index")
        if self.n_segments > _FAN_IN:
            summaries_df = materialize(summaries_df)
        key_cols = [*self.keys, "_index"]

        def decode_summaries(batches: Batches):
            return (
                fold.decode(scalar) for batch in batches for scalar in batch["_summary"]
            )

        def compute_start_states(batches: Batches, state: np.ndarray) -> Batches:
            batches, summary_batches = tee(batches)
            states = accumulate(
                decode_summaries(summary_batches), fold.combine, initial=state
            )
            for batch in batches:
                encoded_states = [next(states).tobytes() for _ in range(len(batch))]
                yield batch.select(key_cols).append_column(
                    "_state", pa.array(encoded_states)
                )

        summary_fold = fold._replace(
            columns=("_summary",),
            summarize=lambda batches: reduce(fold.combine, decode_summaries(batches)),
        )
        summary_sequences = Sequences.of_numbered(
            summaries_df, self.keys, "_index", self.n_segments, _FAN_IN
        )
        schema = extend_schema(summaries_df.select(key_cols), "_state binary")
        return summary_sequences.scan(
            summary_fold, compute_start_states, schema
        ).withColumnRenamed("_index", SEGMENT_COL)

    def summaries(self, fold: Fold) -> DataFrame:
        """Return the ``segment_keys`` and a binary ``_summary`` for each segment of the long sequences."""
        keys = self.segment_keys
        required_cols = list(dict.fromkeys([*keys, *fold.columns]))

        def summarize_segments(batches: Batches) -> Batches:
            for _, segment in group_batches(batches, keys):
                first_batch = next(segment)
                summary = fold.summarize(chain([first_batch], segment))
                key_row = first_batch.select(keys).take([0])
                yield key_row.append_column("_summary", pa.array([summary.tobytes()]))

        segmented_df = self.rows.where(F.col(SEGMENT_COL).isNotNull())
        sorted_df = self._by_segment(segmented_df, self.order).select(required_cols)
        schema = extend_schema(segmented_df.select(keys), "_summary binary")
        return sorted_df.mapInArrow(
            lambda batches: coalesce_batches(summarize_segments(batches)), schema
        )

    def _by_segment(self, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        keys = self.segment_keys
        # Only the few summaries at the root of the aggregation tree have no keys, so one task is enough.
        n_tasks = self.n_tasks if keys else 1
        partitioned_df = (
            rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)
        )
        return partitioned_df.sortWithinPartitions(*keys, *order)


def _find_long_sequences(extents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per sequence that needs more than one segment.

    If a sequence is ordered by an integer column without large gaps, its segments are fixed ranges of ``_width``
    positions starting at ``_first``. Otherwise ``_width`` is null. ``_is_light`` is true if no range can exceed the
    byte limit: either the whole sequence fits, or a range would fit even with the largest row at every position.
    """
    spark = extents.sparkSession
    n_rows = F.col("_n_rows")
    has_byte_stats = "_n_bytes" in extents.columns
    size_ratio = (
        F.col("_n_bytes") / get_segment_bytes(spark) if has_byte_stats else F.lit(0)
    )
    n_segments = F.greatest(
        F.ceil(n_rows / segment_rows(spark)),
        # Target half-full segments, which stay within the byte limit unless row sizes are heavily skewed.
        F.when(size_ratio > 1, F.ceil(2 * size_ratio)),
        F.lit(1 if keys else _MIN_KEYLESS_SEGMENTS),
    )
    first_pos = width = F.lit(None).cast("long")
    fits_limit = size_ratio <= 1
    if FIRST_POS_COL in extents.columns and isinstance(
        extents.schema[FIRST_POS_COL].dataType, IntegralType
    ):
        first_pos = F.col(FIRST_POS_COL).cast("long")
        span = F.try_subtract("_last", first_pos)
        width = F.when(span <= n_rows * _MAX_GAP_FACTOR, F.floor(span / n_segments) + 1)
        if has_byte_stats:
            fits_limit |= (n_rows - 1 <= span) & (
                F.col("_heaviest") <= get_segment_bytes(spark) / width
            )
    layout = (
        n_segments.alias("_n_segments"),
        first_pos.alias(FIRST_POS_COL),
        width.alias("_width"),
        fits_limit.alias("_is_light"),
    )
    return extents.select(*keys, *layout).where(F.col("_n_segments") > 1)
