"""Exact, order-preserving partitioning of records by bytes and by count.

Two input layouts are supported. ``pack`` takes one record per row. ``split_runs`` takes *runs*:
rows that each hold consecutive records, as a ``sizes`` array and an optional ``text`` column of
LF-terminated records. Runs keep text in large chunks, which is far cheaper to transfer.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicewright.functions.text import concat_ordered
from slicewright.operators.batches import (
    Batches,
    extend_schema,
    get_data_buffer,
    append_columns,
)
from slicewright.operators.greedy import (
    EMPTY_FILL,
    INITIAL_STATE,
    Fill,
    combine,
    sizes_to_offsets,
    summarize,
)
from slicewright.operators.limits import PartitionBudget, require_positive
from slicewright.operators.sequences import SEGMENT_COL, Fold, ScanKernel, Sequences
from slicewright.operators.wide_fills import compute_segment_start_states

_BUDGET_COLUMNS = ["_max_items", "_max_bytes"]
_RUN_CONTENT_COLUMNS = ["sizes", "spans", "text"]
_FRAGMENT_BATCH_BYTES = 4 << 20


def pack_by_count(records: Sequences, n_items: int, *, skip: int = 0) -> DataFrame:
    """Add ``part_id`` and ``pos`` for partitions of ``n_items`` records, dropping ``skip`` header records."""
    require_positive(n_items, "the number of records per partition")
    return (
        records.numbered("_n")
        .withColumn("_n", F.col("_n") - skip)
        .where(F.col("_n") >= 0)
        .withColumns(
            {"part_id": F.expr(f"_n div {n_items}"), "pos": F.col("_n") % n_items}
        )
        .drop("_n", SEGMENT_COL)
    )


def pack_evenly(records: Sequences, size: Column, target_bytes: int) -> DataFrame:
    """Add ``part_id`` by bucketing each record's start offset into ranges of ``target_bytes``.

    This needs only a running total, but a partition's last record may push it over the target.
    """
    require_positive(target_bytes, "the target size")
    offsets_df = records.sums_before(part_id=size).drop(SEGMENT_COL)
    return offsets_df.withColumn("part_id", F.expr(f"part_id div {target_bytes}"))


def pack(records: Sequences, size: Column, budget: PartitionBudget) -> DataFrame:
    """Assign records to partitions greedily, exactly as a sequential pass over each input would.

    Adds ``part_id`` (zero-based per input), ``pos`` (the number of preceding records in the
    partition) and ``byte_offset`` (their total size).
    """
    sized_df = records.rows.withColumns(
        {"_size": size, **dict(zip(_BUDGET_COLUMNS, budget))}
    )

    def assign_partitions(batches: Batches, state: np.ndarray) -> Batches:
        fill = Fill.at(state)
        for batch in batches:
            offsets = sizes_to_offsets(batch["_size"].to_numpy())
            record_ranges = fill.add(
                memoryview(offsets), 0, len(batch), *_get_batch_limits(batch)
            )
            start, end, part_id, n_items, n_bytes = np.array(list(record_ranges)).T
            columns = {
                "part_id": np.repeat(part_id, end - start),
                "pos": np.repeat(n_items - start, end - start) + np.arange(len(batch)),
                "byte_offset": np.repeat(n_bytes - offsets[start], end - start)
                + offsets[:-1],
            }
            yield append_columns(
                batch.drop_columns(["_size", *_BUDGET_COLUMNS]), columns
            )

    schema = extend_schema(
        records.rows, "part_id bigint, pos bigint, byte_offset bigint"
    )
    return _greedy_scan(
        records.with_rows(sized_df), "_size", budget, assign_partitions, schema
    )


def split_runs(runs: Sequences, budget: PartitionBudget) -> DataFrame:
    """Split runs at the partition boundaries that ``pack`` would produce for their records.

    Returns one *fragment* per run and partition: the run's other columns, ``part_id``, ``pos``
    (preceding records in the partition), ``first`` (preceding records in the run), ``n_items``,
    ``n_bytes`` and its slice of ``text``. A run may have a ``spans`` array with the length of
    each record in its source; fragments then include ``span_start`` and ``span_bytes``.

    Single-run inputs are split without a shuffle, which also works on streaming DataFrames.
    """
    df = runs.rows.withColumns(dict(zip(_BUDGET_COLUMNS, budget)))
    fields = "part_id bigint, pos bigint, first bigint, n_items bigint, n_bytes bigint"
    if "spans" in df.columns:
        fields += ", span_start bigint, span_bytes bigint"
    if "text" in df.columns:
        fields += ", text string"
    schema = extend_schema(runs.rows.drop(*_RUN_CONTENT_COLUMNS), fields)

    def split_batches(batches: Batches, state: np.ndarray | None = None) -> Batches:
        fill = None if state is None else Fill.at(state)
        for batch in filter(len, batches):
            yield from _split_into_fragments(batch, fill)

    if not runs.order:
        return df.mapInArrow(split_batches, schema)
    return _greedy_scan(runs.with_rows(df), "sizes", budget, split_batches, schema)


def split_and_merge_runs(runs: Sequences, budget: PartitionBudget) -> DataFrame:
    """Like ``split_runs``, with each partition's fragments merged into its first fragment."""
    fragments_df = split_runs(runs, budget)
    if not runs.order:
        return fragments_df
    keys = [*runs.keys, "part_id"]
    agg_exprs = {"n_items": F.sum("n_items"), "n_bytes": F.sum("n_bytes")}
    agg_exprs["text"] = concat_ordered("text", "pos")
    columns = [column for column in fragments_df.columns if column not in keys]
    return fragments_df.groupBy(keys).agg(
        *(agg_exprs.get(c, F.min_by(c, "pos")).alias(c) for c in columns)
    )


def split_runs_by_configs(runs_df: DataFrame) -> DataFrame:
    """Split the ``sizes`` of each single-run input once per config struct in its ``ways`` array.

    A config has ``max_items`` and ``max_bytes`` as in ``PartitionBudget``, and drops the first ``skip`` records.
    Returns one row per partition: the run's other columns, ``way``, ``part_id``, ``n_items``, ``n_bytes``.
    """

    def iter_partitions(
        batch: pa.RecordBatch, configs: pa.Array
    ) -> Iterator[tuple[int, ...]]:
        offsets = memoryview(sizes_to_offsets(batch["sizes"].flatten().to_numpy()))
        bounds = sizes_to_offsets(
            pc.list_value_length(batch["sizes"]).to_numpy()
        ).tolist()
        fields = (
            configs.field(name).to_pylist()
            for name in ("skip", "max_items", "max_bytes")
        )
        for config_index, (row, skip, *limits) in enumerate(
            zip(pc.list_parent_indices(batch["ways"]).to_pylist(), *fields)
        ):
            for start, end, part_id, _, _ in Fill(*EMPTY_FILL).add(
                offsets, bounds[row] + skip, bounds[row + 1], *limits
            ):
                yield row, config_index, part_id, end - start, offsets[end] - offsets[
                    start
                ]

    def split_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            passthrough = batch.drop_columns(["sizes", "ways"])
            configs = batch["ways"].flatten()
            partitions = iter_partitions(batch, configs)
            while batch_partitions := list(
                islice(
                    partitions, _FRAGMENT_BATCH_BYTES // _max_row_bytes(passthrough) + 1
                )
            ):
                row, config_index, part_id, n_items, n_bytes = np.array(
                    batch_partitions, np.int64
                ).T
                columns = {
                    "way": configs.take(config_index),
                    "part_id": part_id,
                    "n_items": n_items,
                    "n_bytes": n_bytes,
                }
                yield append_columns(passthrough.take(row), columns)

    template_df = runs_df.withColumn("way", F.col("ways")[0]).drop("sizes", "ways")
    return runs_df.mapInArrow(
        split_batches,
        extend_schema(template_df, "part_id bigint, n_items bigint, n_bytes bigint"),
    )


def _greedy_scan(
    inputs: Sequences,
    size_column: str,
    budget: PartitionBudget,
    kernel: ScanKernel,
    schema: StructType,
) -> DataFrame:
    def read_sizes_and_limits(batches: Batches) -> tuple[np.ndarray, int, int]:
        sizes = []
        for batch in batches:
            column = batch[size_column]
            sizes.append(
                (
                    column.flatten() if pa.types.is_list(column.type) else column
                ).to_numpy()
            )
        return np.concatenate(sizes), *_get_batch_limits(batch)

    fold = Fold(
        (size_column, *_BUDGET_COLUMNS),
        INITIAL_STATE,
        lambda batches: summarize(*read_sizes_and_limits(batches)),
        combine,
    )
    is_wide = (
        inputs.segmented
        and budget.limits
        and budget.limits.are_wide(inputs.rows.sparkSession)
    )
    return inputs.scan(
        fold,
        kernel,
        schema,
        (
            compute_segment_start_states(inputs, fold, read_sizes_and_limits)
            if is_wide
            else None
        ),
    ).drop(SEGMENT_COL)


def _get_batch_limits(batch: pa.RecordBatch) -> list[int]:
    return [batch[name][0].as_py() for name in _BUDGET_COLUMNS]


def _max_row_bytes(batch: pa.RecordBatch) -> int:
    string_columns = (
        column
        for column in batch.columns
        if column.type in (pa.string(), pa.large_string())
    )
    return 64 + sum(
        pc.max(pc.binary_length(text)).as_py() or 0 for text in string_columns
    )


def _split_into_fragments(batch: pa.RecordBatch, fill: Fill | None) -> Batches:
    """Split a batch of runs, resuming from ``fill``. If ``fill`` is None, treat each run as a complete input."""
    names = batch.column_names
    offsets = sizes_to_offsets(batch["sizes"].flatten().to_numpy())
    bounds = sizes_to_offsets(pc.list_value_length(batch["sizes"]).to_numpy())
    span_offsets = (
        sizes_to_offsets(batch["spans"].flatten().to_numpy())
        if "spans" in names
        else None
    )
    text = get_data_buffer(batch["text"]) if "text" in names else None
    if text is not None and len(text) != offsets[-1]:
        raise ValueError("the sizes of a run must add up to the bytes of its text")

    runs = zip(
        bounds.tolist(),
        bounds[1:].tolist(),
        *(batch[name].to_pylist() for name in _BUDGET_COLUMNS),
    )
    record_ranges = (
        (row, *record_range)
        for row, run in enumerate(runs)
        for record_range in (fill or Fill(*EMPTY_FILL)).add(memoryview(offsets), *run)
    )
    # Every fragment copies its run's passthrough columns, so cap the number of fragments per batch.
    passthrough = batch.select(
        [name for name in names if name not in _RUN_CONTENT_COLUMNS + _BUDGET_COLUMNS]
    )
    batch_size = _FRAGMENT_BATCH_BYTES // _max_row_bytes(passthrough) + 1
    while batch_ranges := list(islice(record_ranges, batch_size)):
        row, start, end, part_id, pos, _ = np.array(batch_ranges, np.int64).T
        columns = {
            "part_id": part_id,
            "pos": pos,
            "first": start - bounds[row],
            "n_items": end - start,
            "n_bytes": offsets[end] - offsets[start],
        }
        if span_offsets is not None:
            columns["span_start"] = span_offsets[start] - span_offsets[bounds[row]]
            columns["span_bytes"] = span_offsets[end] - span_offsets[start]
        if text is not None:
            # Fragments are contiguous in the runs' text buffer, so they only need new offsets into it.
            text_offsets = pa.py_buffer(
                sizes_to_offsets(columns["n_bytes"]).astype(np.int32)
            )
            text_slice = text[int(offsets[start[0]]) : int(offsets[end[-1]])]
            columns["text"] = pa.StringArray.from_buffers(
                len(row), text_offsets, text_slice
            )
        yield append_columns(passthrough.take(row), columns)
