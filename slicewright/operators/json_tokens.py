"""Vectorized tokenizer for batches of JSON documents. It is non-recursive, so it supports any nesting depth."""

import json
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicewright.operators.batches import get_data_buffer
from slicewright.operators.json_syntax import SCALAR_PATTERN, STRING_PART_PATTERN

_VALID_TOKENS_PATTERN = rf'\A(?:[ \t\r\n\[\]{{}},:]|"(?:{STRING_PART_PATTERN})*"|(?:{SCALAR_PATTERN})[ \t\r\n,\]}}])*\z'


def _isin_bytes(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


class Tokens(NamedTuple):
    """Parallel arrays of each token's byte range in ``data``, document row, nesting level and container token.

    An opening bracket has the same level as its sibling values, and a closing bracket has the level of
    the values it encloses. ``well_formed`` flags the rows that contain exactly one valid object or array.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    levels: np.ndarray
    containers: np.ndarray
    is_value: np.ndarray
    well_formed: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        has_valid_tokens = pc.and_(
            *(
                pc.match_substring_regex(texts, p)
                for p in (r"\A[ \t\r\n]*[\[{]", _VALID_TOKENS_PATTERN)
            )
        )
        texts = pc.if_else(has_valid_tokens, texts, "\n")
        data = np.frombuffer(get_data_buffer(texts), np.uint8)
        starts, ends = _token_ranges(data)
        rows = np.searchsorted(
            np.cumsum(pc.binary_length(texts).to_numpy()), starts, side="right"
        )

        token_types = data[starts]
        token_ids = np.arange(len(starts))
        is_open = _isin_bytes(token_types, b"[{")
        is_close = _isin_bytes(token_types, b"]}")
        first_token_ids = np.searchsorted(rows, rows)
        levels = np.cumsum(is_open) - np.cumsum(is_close) - is_open + is_close
        levels -= levels[first_token_ids]
        # Sort by level so that a copy of each opening bracket immediately precedes its direct children.
        members = np.concatenate([token_ids, token_ids[is_open]])
        order = np.lexsort([members, np.concatenate([levels, levels[is_open] + 1])])
        last_open_pos = np.maximum.accumulate(
            np.arange(len(order)) * (order >= len(token_ids))
        )
        containers = np.empty_like(members)
        containers[order] = members[order][last_open_pos]
        containers = containers[: len(token_ids)]

        prev_types = np.roll(token_types, 1)
        in_object = token_types[containers] == ord("{")
        is_key = (token_types == ord('"')) & in_object & _isin_bytes(prev_types, b"{,")
        is_value = ~is_key & ~_isin_bytes(token_types, b"]},:")
        after_value = np.roll(is_value & ~is_open | is_close, 1)
        matches_grammar = (
            is_key
            | is_value
            & np.where(
                in_object, prev_types == ord(":"), _isin_bytes(prev_types, b"[,")
            )
            | (token_types == ord(":")) & np.roll(is_key, 1)
            | (token_types == ord(",")) & after_value
            | is_close
            & ((token_types == ord("}")) == in_object)
            & (after_value | np.roll(is_open, 1))
        )
        is_last = np.diff(rows, append=-1) != 0
        is_invalid = ~(matches_grammar | (token_ids == first_token_ids)) | (
            is_last != (is_close & (levels == 1))
        )
        well_formed = has_valid_tokens.to_numpy(False) & (
            np.bincount(rows[is_invalid], minlength=len(texts)) == 0
        )
        return cls(data, starts, ends, rows, levels, containers, is_value, well_formed)

    def numbers(self) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        """Yield the row indexes, dotted paths and values of numbers by level. Duplicate keys keep the last value."""
        value_ids = np.flatnonzero(self.is_value & self.well_formed[self.rows])
        value_ids = value_ids[np.argsort(self.levels[value_ids], kind="stable")]
        level_ends = np.cumsum(np.bincount(self.levels[value_ids], minlength=1))
        parents = value_ids[: level_ends[0]]
        prefixes = pa.repeat("", level_ends[0])
        for start, end in pairwise(level_ends):
            members = value_ids[start:end]
            members, names = self._named(
                members[np.isin(self.containers[members], parents)]
            )
            parent_prefixes = prefixes.take(
                np.searchsorted(parents, self.containers[members])
            )
            paths = pc.binary_join_element_wise(parent_prefixes, names, "")
            token_types = self.data[self.starts[members]]
            is_number = _isin_bytes(token_types, b"-0123456789")
            is_open = _isin_bytes(token_types, b"[{")
            if is_number.any():
                number_ids = members[is_number]
                yield self.rows[number_ids], paths.filter(is_number), self._texts(
                    number_ids
                ).cast(pa.float64())
            parents = members[is_open]
            prefixes = pc.binary_join_element_wise(paths.filter(is_open), "", ".")

    def _named(self, members: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return one level's value tokens with their keys or array indexes. Duplicate keys keep the last value."""
        containers = self.containers[members]
        in_object = self.data[self.starts[containers]] == ord("{")
        keys = self._texts(members[in_object] - 2).dictionary_encode()
        # A key may contain an unpaired surrogate, which can't be encoded as UTF-8.
        decoded_keys = [
            json.loads(key).encode(errors="replace")
            for key in keys.dictionary.to_pylist()
        ]
        indexes = pa.array(
            np.arange(len(members)) - np.searchsorted(containers, containers)
        ).cast(pa.string())
        names = pc.replace_with_mask(
            indexes, in_object, pa.array(decoded_keys, pa.string()).take(keys.indices)
        )
        dedup_keys = containers << 32 | names.dictionary_encode().indices.to_numpy()
        last_occurrences = np.sort(
            len(dedup_keys) - 1 - np.unique(dedup_keys[::-1], return_index=True)[1]
        )
        return members[last_occurrences], names.take(last_occurrences)

    def _texts(self, token_ids: np.ndarray) -> pa.Array:
        """Return the text of each token. ``token_ids`` must be in ascending order."""
        offsets = np.append(
            0, np.column_stack([self.starts[token_ids], self.ends[token_ids]])
        ).astype(np.int32)
        tokens_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return tokens_and_gaps.take(np.arange(1, len(offsets) - 1, 2))


def _token_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    masked_data = np.frombuffer(
        data.tobytes().replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    is_quote = masked_data == ord('"')
    in_string = np.logical_xor.accumulate(is_quote)
    is_structural = _isin_bytes(masked_data, b"[]{},:") & ~in_string
    in_scalar = ~(in_string | is_quote | is_structural) & (masked_data > ord(" "))
    is_first_byte = (
        is_structural | is_quote & in_string | in_scalar & ~np.roll(in_scalar, 1)
    )
    is_last_byte = (
        is_structural | is_quote & ~in_string | in_scalar & ~np.roll(in_scalar, -1)
    )
    return np.flatnonzero(is_first_byte), np.flatnonzero(is_last_byte) + 1
