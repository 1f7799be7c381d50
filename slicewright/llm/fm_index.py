"""FM-index over a single shard (Ferragina and Manzini, 2000), with vectorized multi-pattern search."""

import numpy as np

from slicewright.llm.arrays import run_start_mask, lengths_to_offsets

# End-of-text sentinel. Never part of a valid search pattern.
END = 0

# Two ranks and a position are packed into one integer sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = (1 << _FIELD_BITS) - 1


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Balanced wavelet tree that branches on the least significant bit first.

    Uses the wavelet matrix layout (Claude and Navarro, 2012): one bit vector per level, with all left
    children before all right children. This needs no pointers and leaves the symbols in sorted order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's count before its position, plus the total count of smaller symbols.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_right = bits.at(positions) if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_right, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """Burrows-Wheeler transform of texts, with a suffix array sampled every ``sample_every`` positions.

    ``symbols`` holds the concatenated texts, each terminated by ``END``, with all values below ``n_symbols``.
    A *row* is a suffix's index in sorted order. Neither the texts nor the full suffix array are stored.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 16):
        if not 0 < len(symbols) <= MAX_SYMBOLS or symbols[-1] != END:
            raise ValueError(
                f"an index takes at most {MAX_SYMBOLS} symbols, of which the last ends a text"
            )
        present = np.zeros(n_symbols, bool)
        present[symbols] = True
        self._codes = ((np.cumsum(present) - 1) * present).astype(np.int32)
        self._n_rows = len(symbols)
        text = self._codes[symbols]
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._tree = WaveletTree(bwt)
        # Also sample the start of each text, so LF-mapping never has to cross an END sentinel.
        is_sampled = (suffix_array % sample_every == 0) | (bwt == END)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run backward search on a matrix of patterns. Return the matched indices, their first rows and counts."""
        codes = self._codes[patterns]
        matched = np.flatnonzero((codes != END).all(axis=1))
        row_ranges = np.repeat([[0], [self._n_rows]], len(matched), axis=1)
        for column in codes.T[::-1]:
            if not len(matched):
                break
            row_ranges = self._tree.rank(row_ranges, column[matched])
            has_match = row_ranges[0] < row_ranges[1]
            matched = matched[has_match]
            row_ranges = row_ranges.compress(has_match, axis=1)
        return matched, row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF-mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.rank(rows[~is_sampled])
            n_steps = n_steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``END`` sentinels sort by position, so comparisons stop at them."""
    is_end = text == END
    ranks = text.astype(np.int64) + is_end.sum()
    ranks[is_end] = np.arange(is_end.sum())
    suffix_array = np.empty(len(text), np.int32)
    prefix_length = 1
    slots = suffixes = np.arange(len(text))
    while len(slots):
        rank_pairs = ranks[suffixes] << _FIELD_BITS | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        keys = np.sort(rank_pairs << _FIELD_BITS | suffixes)
        suffixes = keys & MAX_SYMBOLS
        is_run_start = run_start_mask(keys >> _FIELD_BITS)
        suffix_array[slots], ranks[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_run_start
        )
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        prefix_length = 2 * prefix_length
    return suffix_array
