"""Test token counts, byte-level BPE and token files against the reference tokenizer libraries."""

import base64
import hashlib
import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slicewright.llm import bpe, queries
from slicewright.llm.token_counts import count_tokens
from slicewright.llm.token_files import read_tokens, write_tokens
from slicewright.llm.tokenizing import (
    JsonTokenizer,
    decoded,
    to_token_id_array,
    tokenizer_path,
)
from slicewright.llm.transducer import Transducer, Utf8StreamDecoder, bpe_merge
from slicewright.llm.word_cache import WordCache
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    documents,
    generate_prose,
    read_stored_rows,
)

TOKENIZER = tokenizer_path(queries.TOKENIZER)
RANKS = tokenizer_path(queries.RANKS)
FRAGMENTS = [
    *" \n\t\r 　\x85\x1c'.,;:aZé×ж日😀1=",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def library(path: str = TOKENIZER):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(path: str):
    return (bpe.Codec if path == RANKS else JsonTokenizer)(Path(path).read_bytes())


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("path", [TOKENIZER, RANKS])
@settings(deadline=None, max_examples=300)
@given(tricky_texts)
def test_batch_encoding_matches_reference_tokenizer(path, texts):
    assert encoder(path).encode(pa.array(texts)).to_pylist() == list(
        map(library(path), texts)
    )


@pytest.mark.parametrize("path", [TOKENIZER, RANKS])
def test_encoding_matches_reference_across_unicode_scripts(path):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x41000, 37),
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}\n\nb" for code_point in code_points
    ]
    assert encoder(path).encode(pa.array(texts)).to_pylist() == list(
        map(library(path), texts)
    )


def test_word_cache_encodes_correctly_after_eviction():
    small_cache = WordCache(slot_bits=7)
    for text in (generate_prose(seed, 300) for seed in range(5)):
        ids = small_cache.encode(
            pa.array([text]),
            lambda words: to_token_id_array(map(library(), decoded(words))),
        )
        assert ids.to_pylist() == [library()(text)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", max_size=40),
)
def test_transducer_matches_bpe_for_arbitrary_ranks_despite_state_eviction(
    tokens, text
):
    vocab = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    piece = text.encode()
    expected = [piece] if piece in ranks else bpe_merge(piece, ranks)
    for max_states in 3, 1000:
        assert [
            vocab[i] for i in Transducer(ranks, max_states).encode(piece)
        ] == expected


def test_transducer_state_count_is_bounded_for_periodic_input():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"aaaa": 257}
    transducer = Transducer(ranks)
    assert transducer.encode(b"a" * 100_001) == [257] * 25_000 + [ord("a")]
    assert transducer.n_states < 20


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe3\xed\xf0\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_streaming_utf8_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoding_token_by_token_never_splits_a_character():
    text = "日本語 😀 ok"
    assert (
        "".join(encoder(RANKS).stream(np.array(library(RANKS)(text)), step=1)) == text
    )


def test_encodes_and_decodes_dataframes(spark):
    rows = edge_case_rows(generate_prose(1, 20_000))
    encoded_df = bpe.encode(documents(spark, rows), RANKS)
    assert_rows(encoded_df, [(i, library(RANKS)(text or "")) for i, text in rows])
    assert_rows(bpe.decode(encoded_df, RANKS), [(i, text or "") for i, text in rows])
    malformed_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(NULL, 64)), (3, array(127)) AS t(doc_id, ids)"
    )
    assert_rows(bpe.decode(malformed_df, RANKS), [(1, ""), (2, "a"), (3, "�")])


def test_bpe_round_trip_query(spark, sample_tables):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library(RANKS)(text)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (i, *compute_count_and_digests(text))
        for i, text in read_stored_rows(sample_tables)
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_tables), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_document_counts(spark, name):
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=1500)) for seed in range(12)
    ]
    rows = edge_case_rows(
        generate_prose(2, 5000), "".join(EDGE_CASE_TEXTS[1:14]) * 9, *random_texts
    )
    path = tokenizer_path(name)
    counts = count_tokens(
        documents(spark, rows), path, chunk_chars=101, overlap_chars=60
    ).toArrow()
    expected = [
        (i, len((text or "").encode()), len(library(path)(text or "")))
        for i, text in rows
    ]
    assert_rows(counts.drop_columns("n_chunks"), expected)
    assert max(counts["n_chunks"].to_pylist()) > 300


def test_widens_overlap_only_for_documents_that_fail_to_align(spark):
    plain_text = generate_prose(3, 900)
    misaligned_text = generate_prose(3, 450) + "x" * 200 + generate_prose(4, 450)
    counts = count_tokens(
        documents(spark, [(0, plain_text), (1, misaligned_text)]), TOKENIZER, 100, 60
    )
    plain_row, misaligned_row = counts.orderBy("doc_id").collect()
    assert (plain_row.n_tokens, misaligned_row.n_tokens) == (
        len(library()(plain_text)),
        len(library()(misaligned_text)),
    )
    assert 1 < misaligned_row.n_chunks < plain_row.n_chunks / 5


def test_document_token_counts_query(spark, sample_tables):
    expected_counts = [
        (i, len(text.encode()), len(library()(text)))
        for i, text in read_stored_rows(sample_tables)
    ]
    result = queries.document_token_counts(spark, sample_tables).drop("n_chunks")
    assert_rows(result, [(*row, row[2] > 1024) for row in expected_counts])


def test_token_files_store_all_rows_in_order_with_contiguous_offsets(
    spark, either_scale, tmp_path
):
    rows = edge_case_rows(generate_prose(5, 20_000))
    write_tokens(documents(spark, rows), str(tmp_path), TOKENIZER, 2, shard_bytes=9000)
    result = read_tokens(spark, str(tmp_path)).orderBy("start").toArrow()
    assert_rows(
        result.select(["doc_id", "ids"]),
        [(i, [*library()(text or ""), 2]) for i, text in rows],
    )
    result = result.to_pydict()
    assert result["n_tokens"] == list(map(len, result["ids"]))
    assert result["start"] == [0, *accumulate(result["n_tokens"])][:-1]
    assert result["doc_id"] == [None, None, *sorted(result["doc_id"][2:])]


def test_doc_id_predicate_pushdown_skips_stripes_and_row_groups(spark, tmp_path):
    docs = spark.range(0, 200_000, 2).select(
        F.col("id").alias("doc_id"), F.md5(F.hex("id")).alias("text")
    )
    write_tokens(docs, str(tmp_path), TOKENIZER, 2, stripe_bytes=1 << 16)
    assert max(orc.ORCFile(path).nstripes for path in tmp_path.glob("tokens/*.orc")) > 1

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        query = spark.read.orc(f"{tmp_path}/tokens").where(F.col("doc_id") == doc_id)
        n_matched = len(query.collect())
        scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    assert (1, 1) <= count_matched_and_scanned_rows(77_000) <= (1, 1000)
    # Odd IDs fall within the row groups' min/max ranges, so only the Bloom filters can rule them out.
    assert min(
        count_matched_and_scanned_rows(missing_id) for missing_id in (77_001, 123_457)
    ) == (0, 0)
    plan = (
        read_tokens(spark, str(tmp_path))
        .where("doc_id = 7")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "EqualTo(doc_id,7)" in plan.toString()


def test_token_file_export_query(spark, sample_tables):
    encoded = [
        (i, [*library()(text), 2])
        for i, text in sorted(read_stored_rows(sample_tables))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (i, start, len(ids), zlib.crc32(packed(ids)))
        for (i, ids), start in zip(encoded, starts)
    ]
    assert_rows(queries.token_file_export(spark, sample_tables), expected)


def test_empty_input_produces_empty_results(spark, tmp_path):
    empty_df = documents(spark, [])
    write_tokens(empty_df, str(tmp_path), TOKENIZER, 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    assert count_tokens(empty_df, TOKENIZER).isEmpty()
    assert bpe.round_trip(empty_df, RANKS).isEmpty()
