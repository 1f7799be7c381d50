"""NumPy suffix arrays for a single shard, with sorting and comparison limited to a given depth."""

from bisect import bisect_left

import numpy as np

from slicewright.llm.arrays import run_start_mask

_SEARCH_BYTES = 4 << 20


def uint64_windows(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding + 1, "<u8", padded, strides=(1,))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` bytes.

    Uses Larsson-Sadakane prefix doubling: suffixes that share an ``h``-byte prefix are sorted by the rank
    of the suffix ``h`` bytes later, and singleton groups are skipped from then on. Each round also packs
    as many subsequent ranks into the sort key as fit in one integer.
    """
    n = len(text)
    bits = (len(text) + depth).bit_length()
    positions = np.arange(n, dtype=np.uint64)
    sorted_bytes = (61 - bits) // 8
    # Pack the prefix bytes, their unpadded length and the position into one sortable integer.
    prefixes = uint64_windows(text)[:n].byteswap() >> 64 - 8 * sorted_bytes
    keys = np.sort(
        (prefixes << 3 | np.minimum(positions[::-1], sorted_bytes - 1)) << bits
        | positions
    )
    order = (keys & (1 << bits) - 1).view(np.int64)
    keys = keys >> bits
    # A group's rank is its first slot plus depth. Ranks decrease past the end so that shorter suffixes sort first.
    ranks = np.concatenate(
        [np.zeros(n, np.int32), np.arange(depth, dtype=np.int32)[::-1]]
    )
    slots, suffixes = np.arange(n), order
    while sorted_bytes < depth and len(slots):
        is_start = run_start_mask(keys)
        group_starts = np.maximum.accumulate(slots * is_start)
        ranks[suffixes] = group_starts.astype(np.int32) + depth
        unsorted = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_starts[unsorted]

        for step in range(sorted_bytes, depth, sorted_bytes)[: 63 // bits - 1]:
            keys <<= bits
            keys |= ranks[min(step, depth - sorted_bytes) :].take(suffixes)
        permutation = np.argsort(keys, kind="stable")
        keys = keys[permutation]
        suffixes = suffixes[permutation]
        order[slots] = suffixes
        sorted_bytes *= 63 // bits
    return order


def lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix in ``order`` and its predecessor, capped at ``depth``.

    Kasai's algorithm scans the text and reuses each length, minus one, at the next position. This vectorized
    variant propagates lengths across whole runs of positions and compares bytes only at the end of each run.
    """
    n = len(text)
    windows = uint64_windows(text, depth)
    previous = np.full(n, n)
    previous[order[1:]] = order[:-1]
    same_byte = text == np.append(text, np.uint8(0))[previous]
    ends = np.flatnonzero(~same_byte | (np.diff(previous, append=-1) != 1))

    lengths = np.full(len(ends), depth)
    matching = np.arange(len(ends))
    predecessors = previous[ends]
    for offset in range(0, depth, 8):
        difference = (
            windows[offset:][ends[matching]] ^ windows[offset:][predecessors[matching]]
        )
        differs = difference != 0
        difference = difference[differs]
        lengths[matching[differs]] = (
            offset + np.bitwise_count(~difference & difference - 1).astype(int) // 8
        )
        matching = matching[~differs]
    lengths = np.minimum(lengths, n - np.maximum(ends, predecessors))
    permuted_lcp = np.repeat(lengths + ends, np.diff(ends, prepend=-1)) - np.arange(n)
    return np.minimum(permuted_lcp, depth)[order]


def find_shared_windows(
    text: np.ndarray, runs: list[np.ndarray], length: int
) -> np.ndarray:
    """Return the positions whose ``length``-byte window also occurs in another run.

    Each run must list positions sorted by window content, with no duplicate windows. Runs are merged
    pairwise by binary searching the longer run for the shorter run's windows.
    """
    windows = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
    matches = [np.zeros(0, np.int64)]
    while len(runs) > 1:
        merged = runs[len(runs) & ~1 :]
        for pair in zip(runs[::2], runs[1::2]):
            shorter, longer = sorted(pair, key=len)
            indices, is_match = _search(windows, longer, shorter)
            matches += [shorter[is_match], longer[indices[is_match]]]
            merged.append(np.insert(longer, indices[~is_match], shorter[~is_match]))
        runs = merged
    return np.concatenate(matches)


def _search(
    windows: np.ndarray, run: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in ``run`` and whether it matches. Searches in batches to bound memory."""
    indices = np.zeros(len(queries), np.int64)
    is_match = np.zeros(len(queries), bool)
    batch_size, query_start = max(_SEARCH_BYTES // windows.itemsize, 1), 0
    for start in range(0, len(run), batch_size):
        keys, query_end = windows[run[start : start + batch_size]], len(queries)
        if start + batch_size < len(run):
            query_end = bisect_left(
                queries,
                windows[run[start + batch_size]],
                query_start,
                key=windows.__getitem__,
            )
        for batch in (
            slice(offset, min(offset + batch_size, query_end))
            for offset in range(query_start, query_end, batch_size)
        ):
            query_keys = windows[queries[batch]]
            local_indices = np.searchsorted(keys, query_keys)
            indices[batch], is_match[batch] = (
                start + local_indices,
                keys.take(local_indices, mode="clip") == query_keys,
            )
        query_start = query_end
    return indices, is_match
