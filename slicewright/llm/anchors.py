"""Winnowing: select sparse anchor positions that are consistent across identical substrings.

A *window* is ``length`` bytes of one text. Its anchor is the position in its first half where the
next bytes have the minimum hash, and the anchor's fingerprint covers half a window from there.
Identical windows have identical fingerprints, and adjacent windows usually share an anchor.
"""

from typing import NamedTuple, Self

import numpy as np

from slicewright.llm.arrays import run_start_mask, mix_hashes
from slicewright.llm.suffix_arrays import uint64_windows

MIN_LENGTH = 16

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SCAN_BYTES = 1 << 15


class Anchors(NamedTuple):
    """Parallel arrays in anchor order: fingerprint, text index, first selecting window and window count."""

    fingerprints: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Self:
        words = uint64_windows(data, length)
        half_length = length // 2
        anchor_positions = np.empty(len(data), np.uint32)
        for start in range(0, len(data), _SCAN_BYTES):
            end = min(start + _SCAN_BYTES, len(data))
            positions = np.arange(start, end + half_length - 1, dtype=np.uint64)
            keys = (
                words[start : end + half_length - 1] * _GOLDEN_RATIO >> 32 << 32
                | positions
            )
            anchor_positions[start:end] = _sliding_minimum(keys, half_length)

        window_start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = np.append(run_start_mask(anchor_positions), True)
        is_boundary[offsets] = is_boundary[window_start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        text_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        is_full_window = boundaries[:-1] < window_start_limits[text_ids]
        run_starts = boundaries[:-1][is_full_window]
        return cls(
            fingerprints(words, anchor_positions[run_starts], half_length),
            text_ids[is_full_window],
            run_starts,
            np.diff(boundaries)[is_full_window],
        )


def fingerprints(words: np.ndarray, positions: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the ``n_bytes`` bytes starting at each position, given the ``uint64_windows`` of the text."""
    hashes = np.zeros(len(positions), np.uint64)
    positions = positions.astype(np.int64)
    for offset in [*range(0, n_bytes - 8, 8), n_bytes - 8]:
        hashes = mix_hashes(hashes + words[offset:][positions] + _GOLDEN_RATIO)
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
