"""Greedy partitioning by record size, parallelised with segment summaries.

A non-empty partition closes before the record that would push it over ``max_bytes``, or once it
holds ``max_items`` records. An oversized record gets its own partition.

Each boundary depends on the previous one, but a segment has only a few possible entry states: the
partition left open by earlier segments consumes a prefix of its records, at most a partition's
worth. A summary lists the outcome of each entry state, so its size is bounded by the limits
rather than the input. Two adjacent summaries combine into another summary.

Row 0 of a summary is ``(n_items, n_bytes, max_items, max_bytes, 0)``. Each remaining row is a step
``(prefix items, prefix bytes, partitions opened, open items, open bytes)``, which also covers
longer prefixes up to the next step. The last three values are the *fill* state.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

UNLIMITED = 1 << 61

# Start with no partitions opened and a full placeholder, so the first record opens a new one.
EMPTY_FILL = (0, UNLIMITED, 0)
INITIAL_STATE = np.array(
    [(UNLIMITED, UNLIMITED, 0, 0, 0), (0, 0, *EMPTY_FILL)], dtype=np.int64
)


class Fill:
    """Tracks the open partition of one input as records are added."""

    def __init__(self, n_opened: int, n_items: int, n_bytes: int):
        self.n_opened = n_opened
        self.n_items = n_items
        self.n_bytes = n_bytes

    @classmethod
    def at(cls, state: np.ndarray) -> "Fill":
        return cls(*state[1, 2:].tolist())

    def add(
        self,
        offsets: Sequence[int],
        start: int,
        stop: int,
        max_items: int,
        max_bytes: int,
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Assign records ``start`` to ``stop`` to partitions, given their cumulative byte ``offsets``.

        Yields ``(start, end, part_id, preceding items, preceding bytes)`` for each range of records
        in the same partition. Costs one binary search per range.
        """
        while start < stop:
            max_offset = offsets[start] + max_bytes - self.n_bytes
            if self.n_items >= max_items or offsets[start + 1] > max_offset:
                self.n_opened, self.n_items, self.n_bytes = self.n_opened + 1, 0, 0
                max_offset = offsets[start] + max_bytes
            max_end = min(stop, start + max_items - self.n_items)
            end = bisect_right(offsets, max_offset, start + 2, max_end + 1) - 1
            yield start, end, self.n_opened - 1, self.n_items, self.n_bytes
            self.n_items += end - start
            self.n_bytes += offsets[end] - offsets[start]
            start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each record's start offset, followed by the end offset of the last record."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def summarize(sizes: np.ndarray, max_items: int, max_bytes: int) -> np.ndarray:
    """Build a segment's summary from its record ``sizes``."""
    n, offsets = len(sizes), sizes_to_offsets(sizes)
    index = np.arange(n)
    end_by_bytes = np.searchsorted(offsets, offsets[:-1] + max_bytes, "right") - 1
    next_start = np.maximum(index + 1, np.minimum(end_by_bytes, index + max_items))

    # Use pointer doubling to find the segment's last partition from every possible start record.
    hops = (next_start < n).astype(np.int64)
    last_start = np.where(hops, next_start, index)
    while (extra_hops := hops[last_start]).any():
        hops = hops + extra_hops
        last_start = last_start[last_start]

    entries = index[: next_start[0] + 1] if n else index
    last_start = last_start[entries]
    steps = (
        entries,
        offsets[entries],
        hops[entries] + 1,
        n - last_start,
        offsets[n] - offsets[last_start],
    )
    return _summary((n, offsets[n], max_items, max_bytes, 0), np.column_stack(steps))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the summaries of two adjacent segments, or advance a state past a segment."""
    totals, limits = second[0, :2], second[0, 2:4]
    if not totals[0]:
        return first
    steps = np.hstack([first[1:, :2], _apply_summary(first[1:, 2:], second)])

    # The open partition may also consume the entire first segment and end within the second.
    shifted_steps = second[1:] + (*first[0, :2], 0, 0, 0)
    if first[0, 0]:
        shifted_steps = shifted_steps[(shifted_steps[:, :2] <= limits).all(axis=1)]
    return _summary(
        (*(first[0, :2] + totals), *limits, 0), np.vstack([steps, shifted_steps])
    )


def _apply_summary(fills: np.ndarray, summary: np.ndarray) -> np.ndarray:
    """Return each fill state after adding the summarised records."""
    totals = summary[0, :2]
    limits = summary[0, 2:4]
    steps = summary[1:]
    capacity = limits - fills[:, 1:]
    by_items = np.searchsorted(steps[:, 0], capacity[:, 0], "right")
    by_bytes = np.searchsorted(steps[:, 1], capacity[:, 1], "right")
    new_fills = steps[np.maximum(np.minimum(by_items, by_bytes) - 1, 0), 2:]
    new_fills[:, 0] += fills[:, 0]
    segment_fits = (capacity >= totals).all(axis=1)
    new_fills[segment_fits] = fills[segment_fits] + (0, *totals)
    return new_fills


def _summary(header: tuple, steps: np.ndarray) -> np.ndarray:
    """Build a summary, keeping only the first of any consecutive steps with the same outcome."""
    outcome_changed = np.ones(len(steps), bool)
    outcome_changed[1:] = (steps[1:, 2:] != steps[:-1, 2:]).any(axis=1)
    return np.vstack([np.array(header, np.int64), steps[outcome_changed]])
