"""Byte-level BPE encoding and decoding of a corpus, using a ``.tiktoken`` rank file."""

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from slicewright.llm.arrays import to_binary_array, flatten_bytes, flatten_lists
from slicewright.llm.rows import select_keyed_text
from slicewright.llm.tasks import map_column, cache_per_worker
from slicewright.llm.tokenizing import decoded, to_token_id_array
from slicewright.llm.transducer import Transducer, Utf8StreamDecoder
from slicewright.llm.word_cache import WordCache

# Pre-tokenization pattern. Contractions, letters, digits, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. Rank file encoders pre-tokenize with that version, where
# these code points are unassigned and therefore treated as symbols.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_IDS_PER_STEP = 4096


class Codec:
    """Batch BPE encoder and decoder. Special token strings are treated as plain text."""

    def __init__(self, rank_file: bytes):
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spelling = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._transducer = Transducer(ranks)
        self._split = regex.compile(_pattern_for_unicode_16(), regex.V1).findall
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(
            texts,
            lambda words: to_token_id_array(map(self._encode_word, decoded(words))),
        )

    def decode(self, ids: pa.Array) -> list[str]:
        values, offsets = flatten_lists(ids)
        return ["".join(self.stream(row)) for row in np.split(values, offsets[1:-1])]

    def stream(self, ids: np.ndarray, step: int = _IDS_PER_STEP):
        """Decode ``ids`` incrementally, ``step`` at a time. Yielded chunks never split a character."""
        decoder = Utf8StreamDecoder()
        for start in range(0, len(ids), step):
            tokens = self._spelling.take(ids[start : start + step])
            if tokens.null_count:
                raise IndexError("an id is not in the vocabulary")
            yield decoder.feed(flatten_bytes(tokens)[0].tobytes())
        yield decoder.finish()

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in self._split(word):
            ids += self._transducer.encode(piece.encode())
        return ids


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize each document into a row of ``doc_id`` and ``ids``. Null or empty text produces no ids."""
    get_codec = _broadcast_codec(docs, rank_file)
    texts = select_keyed_text(docs).drop("text_key")
    return map_column(
        texts,
        "text",
        lambda column: {"ids": get_codec().encode(column)},
        "ids array<int>",
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD. An out-of-vocabulary
    id fails the job.
    """
    get_codec = _broadcast_codec(encoded, rank_file)
    ids_df = encoded.selectExpr("doc_id", "array_compact(ids) AS ids")
    return map_column(
        ids_df,
        "ids",
        lambda column: {"text": get_codec().decode(column)},
        "text string",
    )


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` as little-endian uint32, and ``decoded``."""
    get_codec = _broadcast_codec(docs, rank_file)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts)
        values, offsets = flatten_lists(ids)
        return {
            "ids": to_binary_array(values.astype("<u4"), offsets),
            "decoded": get_codec().decode(ids),
        }

    texts = select_keyed_text(docs).drop("text_key")
    return map_column(texts, "text", encode_and_decode, "ids binary, decoded string")


def _pattern_for_unicode_16() -> str:
    excluded_ranges = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    return regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{excluded_ranges}]]",
        SPLIT_PATTERN,
    )


def _broadcast_codec(df: DataFrame, rank_file: str) -> Callable[[], Codec]:
    return cache_per_worker(df.sparkSession, Path(rank_file).read_bytes(), Codec)
