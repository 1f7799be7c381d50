"""Encode full texts with a tokenizer file, caching the token ids of each distinct word where possible."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slicewright.llm.arrays import (
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from slicewright.llm.tasks import cache_per_worker
from slicewright.llm.word_cache import WordCache

# Strict upper bound on how many characters a split pattern reads past the end of its match.
_PATTERN_LOOKAHEAD = 4
# Matches a word of Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"
# Byte-level vocabularies map bytes that aren't visible Latin-1 characters to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def decoded(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]


def to_token_id_array(rows: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("i"), [0]
    for row in rows:
        ids.fromlist(row)
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.int32), np.array(offsets))


def append_end_token(ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each sequence and return the flattened token ids and their offsets."""
    values, offsets = flatten_lists(ids)
    return np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))


class TokenBoundaries(NamedTuple):
    """Character offsets at which tokenization restarts, and the number of tokens before each."""

    places: np.ndarray
    tokens_before: np.ndarray
    n_tokens: int


class JsonTokenizer:
    """Wraps a Hugging Face ``.json`` tokenizer, without truncating, padding or adding special tokens.

    Within ``margin`` characters of its ends, a chunk may be split differently from the full text.
    """

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        # When no special tokens are added, the post-processor only trims offsets.
        self._library.post_processor = None
        config = json.loads(content)
        added_token_lengths = [
            len(token["content"]) for token in config["added_tokens"]
        ]
        self.margin = max(added_token_lengths, default=0) + _PATTERN_LOOKAHEAD
        self._model = self._library.model
        self._cache = WordCache() if _supports_word_cache(config) else None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            return self._cache.encode(texts, self._encode_words)
        return to_token_id_array(map(self._encode_text, decoded(texts)))

    def boundaries(self, text: str) -> TokenBoundaries:
        """Return the pre-token start boundaries, which merges never cross."""
        encoding = self._library.encode(text, add_special_tokens=False)
        token_offsets = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        )
        char_offsets = [
            encoding.token_to_chars(offset)[0] for offset in token_offsets.tolist()
        ]
        return TokenBoundaries(
            np.array(char_offsets, np.int64), token_offsets, len(encoding)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode ``words``, bypassing the pre-tokenizer for plain words since they need no splitting."""
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        data, offsets = flatten_bytes(words.filter(is_plain))
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokens = [
            self._model.tokenize(byte_level_text[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        other_ids = to_token_id_array(
            map(self._encode_text, decoded(words.filter(~is_plain)))
        )
        all_ids = pa.concat_arrays(
            [
                other_ids,
                to_list_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, tokens), int))
                ),
            ]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_text(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """Wraps a SentencePiece ``.model`` tokenizer, without adding BOS or EOS tokens."""

    margin = _PATTERN_LOOKAHEAD

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content, num_threads=1)
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        self._opens_word = np.array([piece.startswith("▁") for piece in pieces])
        self._ends_in_space = np.array([piece.endswith("▁") for piece in pieces])
        self._spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_token_id_array(map(self._library.encode, decoded(texts)))

    def boundaries(self, text: str) -> TokenBoundaries:
        """Return the starts of space runs, or no boundaries if pieces span them or normalization alters them."""
        ids = np.array(self._library.encode(text), np.int64)
        token_offsets = (
            np.flatnonzero(self._opens_word[ids[1:]] & ~self._ends_in_space[ids[:-1]])
            + 1
        )
        is_space = np.isin(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), [ord(" "), ord("▁")]
        )
        char_offsets = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        if self._spans_words or len(char_offsets) != len(token_offsets):
            char_offsets = token_offsets = token_offsets[:0]
        return TokenBoundaries(char_offsets, token_offsets, len(ids))


def _supports_word_cache(config: dict) -> bool:
    """Return whether ``WordCache`` produces the same ids as full-text encoding for this tokenizer."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
        and all(
            re.fullmatch("<[A-Za-z_|]*>", token["content"])
            for token in config["added_tokens"]
        )
    )


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], JsonTokenizer | PieceTokenizer]:
    """Broadcast the tokenizer at ``path`` and return a getter for it. Executors don't need the file."""
    tokenizer_cls = PieceTokenizer if path.endswith(".model") else JsonTokenizer
    return cache_per_worker(spark, Path(path).read_bytes(), tokenizer_cls)
