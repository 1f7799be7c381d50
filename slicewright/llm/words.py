"""Vectorized extraction of words and word n-grams from a batch of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from slicewright.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: 0x20 and 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x04)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense ID to each distinct ``(left, right)`` pair. Inputs must be non-negative."""
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


class Words(NamedTuple):
    """Dictionary-encoded words, split on ASCII whitespace. ``offsets`` delimits each text's words."""

    vocabulary: pa.Array
    ids: np.ndarray
    first_bytes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        data, text_offsets = flatten_bytes(texts)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        words = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts + 1)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def shingle_ids(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and an ID that is collision-free within this batch."""
        text_indices, columns = self._shingles(self.ids + 1, width)
        ids = next(columns)
        for column in columns:
            ids = factorize_pairs(ids, column)
        return text_indices, ids

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and a 64-bit hash that is stable across batches."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )
        text_indices, columns = self._shingles(word_hashes[self.ids], width)
        hashes = np.zeros(len(text_indices), np.uint64)
        for column in columns:
            hashes = mix_hashes(hashes + column)
        return text_indices, hashes

    def _shingles(self, values: np.ndarray, width: int):
        """Build sliding windows of ``width`` words, by column. Shorter texts get one zero-padded window."""
        n_words = np.diff(self.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        padded_offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(padded_offsets[-1], values.dtype)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = values
        starts = concat_ranges(padded_offsets[:-1], n_shingles)
        return parent_indices(lengths_to_offsets(n_shingles)), (
            padded[shift:][starts] for shift in range(width)
        )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    data, offsets = flatten_bytes(texts)
    return Words.of(
        to_binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )
