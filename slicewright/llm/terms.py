"""Split texts into passages and build TF-IDF vectors over all their words and word prefixes."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicewright.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
)
from slicewright.llm.block_max import SparseVectors
from slicewright.llm.words import split_normalized_words

# Word prefixes of these character lengths are also terms, so that inflected forms match.
STEM_LENGTHS = (3, 5, 7)
PASSAGE_WORDS = 400


class Passages(NamedTuple):
    """Texts split into the fewest evenly sized passages of at most ``PASSAGE_WORDS`` words.

    ``counts`` holds per-passage term frequencies, where a term is an index into the sorted 64-bit ``hashes``.
    ``edges`` delimits each text's passages, and ``first_words`` is each passage's word offset within its text.
    """

    hashes: np.ndarray
    counts: SparseVectors
    edges: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, most_words: int = PASSAGE_WORDS) -> Self:
        words = split_normalized_words(texts)
        n_words = np.diff(words.offsets)
        n_passages = -(-n_words // most_words)
        edges = lengths_to_offsets(n_passages)
        text_idx = parent_indices(edges)
        first_words = (
            (np.arange(len(text_idx)) - edges[text_idx])
            * n_words[text_idx]
            // n_passages[text_idx]
        )
        passage_bits = (
            parent_indices(
                np.append(words.offsets[text_idx] + first_words, len(words.ids))
            )
            << 32
        )

        hashes, exists = term_hashes(words.vocabulary)
        term_table = np.full(exists.shape, -1, np.int32)
        hashes, term_table[exists] = np.unique(hashes[exists], return_inverse=True)
        pairs = (passage_bits | terms[words.ids] for terms in term_table)
        pairs = np.sort(np.concatenate([packed[packed >= 0] for packed in pairs]))
        run_starts = np.flatnonzero(run_start_mask(pairs))
        offsets = np.searchsorted(pairs[run_starts], np.arange(len(text_idx) + 1) << 32)
        counts = SparseVectors(
            pairs[run_starts] & 0xFFFFFFFF,
            np.diff(run_starts, append=len(pairs)),
            offsets,
        )
        return cls(hashes, counts, edges, first_words)


def term_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased term hashes and a validity mask, with one row for whole words and one per stem length."""
    data, offsets = flatten_bytes(pc.utf8_lower(words.view(pa.large_string())))
    starts, ends = offsets[:-1], offsets[1:]
    # The hash is a sum over (position, byte) pairs, so any prefix hash is a difference of cumulative sums.
    positions = np.arange(len(data)) - np.repeat(starts, ends - starts)
    sums = lengths_to_offsets(
        mix_hashes(((positions + 1 << 8) + data).view(np.uint64)).view(np.int64)
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first_char_idx = np.searchsorted(char_starts, offsets)
    stem_ends = [
        char_starts.take(first_char_idx[:-1] + length, mode="clip")
        for length in STEM_LENGTHS
    ]
    hashes = [
        sums[ends] - sums[starts],
        *(sums[stem_end] - sums[starts] + 1 for stem_end in stem_ends),
    ]
    return (
        np.array(hashes),
        np.diff(first_char_idx) >= np.array([0, *STEM_LENGTHS])[:, None],
    )


def lookup_term_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    indices = np.searchsorted(vocabulary, hashes)
    return np.where(
        np.append(vocabulary, 0)[indices] == hashes, indices, len(vocabulary)
    )


def unit_vectors(
    passages: Passages, vocabulary: np.ndarray, weights: np.ndarray
) -> SparseVectors:
    """Return L2-normalized passage vectors of log(1 + count) times the term weight.

    The last entry of ``weights`` applies to out-of-vocabulary terms. They contribute to the norm and are then
    dropped, since they cannot affect a dot product with an in-vocabulary vector.
    """
    terms, counts, offsets = passages.counts
    terms = lookup_term_indices(vocabulary, passages.hashes)[terms]
    rows = parent_indices(offsets)
    values = np.log1p(counts) * weights[terms]
    values /= np.sqrt(np.bincount(rows, values * values))[rows]
    return SparseVectors(terms, values, offsets).where(terms < len(vocabulary))
