"""Greedy partitioning for partitions that span many segments.

A segment summary that covers every possible start state grows with the partition size. With large partitions,
however, few segments contain a boundary. Each segment therefore writes its cumulative offsets to a file, in
parallel, and returns only its totals. A sequential pass adds up the segments that fit entirely and searches an
offsets file only where a partition ends. Its cost scales with the segment and partition counts, in constant memory.
"""

import secrets
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slicewright.operators.batches import Batches, extend_schema, group_batches
from slicewright.operators.greedy import (
    EMPTY_FILL,
    INITIAL_STATE,
    Fill,
    sizes_to_offsets,
)
from slicewright.operators.sequences import SEGMENT_COL, Fold, Sequences
from slicewright.scratch import materialize, scratch_folder
from slicewright.storage import OwnFolder, TaskFiles, require_task_accessible

# Returns (item sizes, max items, max bytes) for a segment.
GatherFn = Callable[[Batches], tuple[np.ndarray, int, int]]


class _FileBackedOffsets:
    """A random-access view of a file of int64 offsets, read on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def __getitem__(self, index: int) -> int:
        return int.from_bytes(self._file.read_at(8, 8 * index), "little")


def compute_segment_start_states(
    sequences: Sequences, fold: Fold, gather_fn: GatherFn
) -> DataFrame:
    """Compute each segment's start state under the greedy ``fold``, for use with ``sequences.scan``."""
    spark = sequences.rows.sparkSession
    keys = list(sequences.keys)
    files = TaskFiles.of(spark)
    offsets_folder = OwnFolder(
        spark, require_task_accessible(spark, scratch_folder(spark, "offsets"))
    ).location

    def write_offsets(batches: Batches) -> np.ndarray:
        # Each task attempt writes its own file, so a retry never corrupts one that is in use.
        (sizes, *limits), file_id = gather_fn(batches), secrets.randbits(63)
        filesystem, path = files.resolve(f"{offsets_folder}/{file_id}")
        offsets = sizes_to_offsets(sizes)
        with filesystem.open_output_stream(path) as stream:
            stream.write(offsets.astype("<i8").tobytes())
        return np.array([(len(sizes), offsets[-1], *limits, file_id)], np.int64)

    def advance_fill(fill: Fill, summary: pa.Scalar) -> bytes:
        """Advance ``fill`` in place to the end of a segment and return the segment's start state."""
        start_state = np.array(
            [INITIAL_STATE[0], (0, 0, fill.n_opened, fill.n_items, fill.n_bytes)],
            np.int64,
        )
        n_items, n_bytes, max_items, max_bytes, file_id = fold.decode(summary)[
            0
        ].tolist()
        if (
            fill.n_opened
            and fill.n_items + n_items <= max_items
            and fill.n_bytes + n_bytes <= max_bytes
        ):
            fill.n_items, fill.n_bytes = fill.n_items + n_items, fill.n_bytes + n_bytes
        else:
            with files.open(f"{offsets_folder}/{file_id}") as file:
                deque(
                    fill.add(
                        _FileBackedOffsets(file), 0, n_items, max_items, max_bytes
                    ),
                    maxlen=0,
                )
        return start_state.tobytes()

    def scan_summaries(batches: Batches) -> Batches:
        for _, summary_batches in group_batches(batches, keys):
            fill = Fill(*EMPTY_FILL)
            for batch in summary_batches:
                states = pa.array(
                    [advance_fill(fill, summary) for summary in batch["_summary"]]
                )
                yield batch.drop_columns("_summary").append_column("_state", states)

    totals_df = materialize(sequences.summaries(fold._replace(summarize=write_offsets)))
    partitioned_df = totals_df.repartition(*keys) if keys else totals_df.repartition(1)
    schema = extend_schema(totals_df.drop("_summary"), "_state binary")
    return partitioned_df.sortWithinPartitions(*keys, SEGMENT_COL).mapInArrow(
        scan_summaries, schema
    )
