"""Word-level token cache that avoids tokenizing repeated words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from slicewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from slicewright.llm.words import is_space

# Maximum length of a cached word. Each key is stored as three 64-bit integers.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)).view(
    np.int64
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_IDS_PER_SLOT = 8
# Process the input in chunks that fit in the CPU cache.
_STEP_BYTES, _STEP_WORDS = 1 << 17, 1 << 14

Encoder = Callable[[pa.Array], pa.Array]


class WordCache:
    """Fixed-size hash table mapping words to token IDs for the byte-level BPE split pattern.

    The pattern has no lookbehind, and a match never extends from non-whitespace into whitespace,
    from a letter into a digit or punctuation, or past a single line feed. Text can therefore be
    split at those boundaries, with only the cache misses passed to ``encode_words``.
    """

    def __init__(self, slot_bits: int = 21):
        self._shift = 64 - slot_bits
        # Each slot holds a word and one packed integer: token offset, token count and word length.
        self._slots = np.zeros((1 << slot_bits, 4), np.int64)
        self._ids = np.zeros(_IDS_PER_SLOT << slot_bits, np.int32)
        self._n_ids = 0
        # Lookup table of non-ASCII whitespace, indexed by the last two bytes. Never split after these.
        self._ends_space = np.zeros(1 << 16, bool)
        for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
            self._ends_space[int.from_bytes(space.encode()[-2:])] = True

    def encode(self, texts: pa.Array, encode_words: Encoder) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        boundaries = np.sort(
            np.concatenate([*self._cuts(padded), offsets]), kind="stable"
        )
        chunks = (
            boundaries[start : start + _STEP_WORDS + 1]
            for start in range(0, len(boundaries), _STEP_WORDS)
        )
        ids, counts = map(
            np.concatenate,
            zip(*(self._ids_of(padded, chunk, encode_words) for chunk in chunks)),
        )
        return to_list_array(
            ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    def _cuts(self, data: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(data), _STEP_BYTES):
            chunk = data[start : start + _STEP_BYTES + 3]
            space_mask = is_space(chunk)
            letter_mask = (chunk | 0x20) - np.uint8(ord("a")) < 26
            digit_or_punct_mask = (chunk >= ord("!")) & (chunk <= ord(";"))
            # U+00C0 to U+00FF are also letters, except for the symbols × and ÷.
            after_letter = letter_mask[1:-2] | (chunk[:-3] == 0xC3) & (
                chunk[1:-2] | 0x20 != 0xB7
            )
            splits = (
                np.flatnonzero(
                    space_mask[2:-1] & ~space_mask[1:-2]
                    | digit_or_punct_mask[2:-1] & after_letter
                )
                + 2
            )
            splits = splits[
                ~self._ends_space[
                    chunk[splits - 2].astype(np.uint16) << 8 | chunk[splits - 1]
                ]
            ]
            line_starts = splits[chunk[splits] == ord("\n")] + 1
            yield np.append(splits, line_starts[letter_mask[line_starts]]) + start

    def _ids_of(
        self, data: np.ndarray, boundaries: np.ndarray, encode_words: Encoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and per-word token counts for the words between ``boundaries``."""
        lengths = np.diff(boundaries)
        windows = np.ndarray(
            len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
        )
        keys = windows[boundaries[:-1]].view(np.int64).reshape(-1, 3) & _KEY_MASKS.take(
            lengths, axis=0, mode="clip"
        )
        a, b, c = keys.view(np.uint64).T
        slots = (
            a * _HASH_MULTIPLIERS[0]
            + b * _HASH_MULTIPLIERS[1]
            + c * _HASH_MULTIPLIERS[2]
            >> self._shift
        ).view(np.int64)
        packed, is_hit = self._probe(slots, keys, lengths)
        # On a collision, use the adjacent slot so that early and frequent words are rarely evicted.
        collisions = np.flatnonzero(~is_hit & (packed != 0))
        slots[collisions] ^= 1
        packed[collisions], is_hit[collisions] = self._probe(
            slots[collisions], keys[collisions], lengths[collisions]
        )
        misses = np.flatnonzero(~is_hit)
        starts, counts = packed >> 16, packed >> 8 & 0xFF

        words = to_binary_array(data, boundaries).take(misses).dictionary_encode()
        (new_ids, offsets), word_indices = (
            flatten_lists(encode_words(words.dictionary)),
            words.indices.to_numpy(),
        )
        starts[misses], counts[misses] = (
            self._n_ids + offsets[word_indices],
            np.diff(offsets)[word_indices],
        )
        if self._n_ids + len(new_ids) > len(self._ids):
            ids = np.append(self._ids[: self._n_ids], new_ids)
            self._slots[:], self._n_ids = 0, 0
            return ids[concat_ranges(starts, counts)], counts

        self._ids[self._n_ids : self._n_ids + len(new_ids)] = new_ids
        self._n_ids += len(new_ids)
        inserts = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[inserts]] = np.column_stack(
            [
                keys[inserts],
                starts[inserts] << 16 | counts[inserts] << 8 | lengths[inserts],
            ]
        )
        return self._ids[concat_ranges(starts, counts)], counts

    def _probe(
        self, slots: np.ndarray, keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's packed metadata and whether the slot holds the requested word."""
        a, b, c, packed = self._slots.take(slots, axis=0).T
        return (
            packed.copy(),
            (a ^ keys[:, 0] | b ^ keys[:, 1] | c ^ keys[:, 2] | packed & 0xFF ^ lengths)
            == 0,
        )
