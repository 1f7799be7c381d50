"""Test importance weights and ranks against a pure-Python reference that counts n-grams and sorts globally."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from slicewright.llm import queries
from slicewright.llm.resampling import (
    SamplingConfig,
    HashedFeatures,
    top_n_condition,
    kl_divergence,
    rank_documents,
    resample,
)
from slicewright.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose, read_stored_rows


def brute_force(
    rows: list[tuple], target: list, features=HashedFeatures(), draw=SamplingConfig()
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            b" ".join(words[i : i + n])
            for n in lengths
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram) % features.n_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([t for _, t in rows], target)
    )
    n_source, n_target = (
        counts.total() + features.n_buckets for counts in (source_counts, target_counts)
    )
    ratios = {
        b: (target_counts[b] + 1) * n_source / ((n + 1) * n_target)
        for b, n in source_counts.items()
    }
    log_ratios = {b: math.floor(1000 * math.log(ratio)) for b, ratio in ratios.items()}
    scored = []
    for doc_id, text in rows:
        id_hash = int(
            hashlib.sha256(
                f"{draw.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                doc_id,
                len(tokenize(text)),
                len(hash_ngrams(text)),
                weight,
                weight + gumbel_noise,
            )
        )
    scored.sort(
        key=lambda row: (row[1] < draw.min_words, -row[-1], row[0] is None, row[0])
    )
    sample_size = sum(row[1] >= draw.min_words for row in scored) * draw.percent // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    ]


@pytest.mark.parametrize(
    "features, draw, scale",
    [
        (HashedFeatures(), SamplingConfig(), "spark"),
        (HashedFeatures(1, 2, 97), SamplingConfig(100, 0, 1), "spark"),
        (HashedFeatures(2, 3, 1000), SamplingConfig(50, 2, 7), "as_if_large"),
    ],
)
def test_weights_and_ranks_match_brute_force(spark, request, features, draw, scale):
    request.getfixturevalue(scale)
    rows = (
        edge_case_rows(
            *(generate_prose(n, 10 + n % 25) for n in range(200)),
            generate_prose(1, 30_000),
        )
        + [(7, generate_prose(7, 22))] * 300
    )
    target = [None, "", *(generate_prose(n, 30).upper() for n in range(0, 60, 3))]
    ranked_df = rank_documents(
        documents(spark, rows),
        documents(spark, list(enumerate(target))),
        features,
        draw,
    )
    assert_rows(ranked_df.drop("text_key"), brute_force(rows, target, features, draw))


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(n, None) for n in range(-3000, 3000)]
    config = SamplingConfig(percent=50, min_words=0)
    expected = brute_force(rows, [], draw=config)
    assert len({score for *_, score, rank in expected if rank}) < 2500
    assert_rows(
        rank_documents(documents(spark, rows), documents(spark, []), draw=config).drop(
            "text_key"
        ),
        expected,
    )


def test_top_n_cutoff_is_exact_with_ties_and_extreme_values(spark):
    rng = random.Random(0)
    values = [-(2**63), -(2**40), -1, 0, 1, 2, 2**63 - 1]
    rows = sorted((rng.choice(values), rng.choice(values), n) for n in range(300))
    df = materialize(spark.createDataFrame(rows, "a long, b long, c long"))
    for n in 0, 1, 131, 299, 300:
        assert_rows(df.where(top_n_condition(df, ["a", "b", "c"], n)), rows[:n])


def test_samples_documents_similar_to_target(spark):
    similar_rows = [
        (n, f"{generate_prose(n, 10)} {'proof lemma theorem ' * 5}") for n in range(10)
    ]
    docs = documents(
        spark,
        [
            *similar_rows,
            *((n, generate_prose(n, 25)) for n in range(10, 100)),
            (100, "lemma"),
        ],
    )
    sampled_df = resample(
        docs, documents(spark, [(0, "Theorem, lemma, proof. " * 900)])
    )
    assert sampled_df.columns == docs.columns
    assert_rows(sampled_df.select("doc_id", "text"), similar_rows)


def test_sample_is_empty_with_too_few_documents(spark):
    for rows in [], [(1, generate_prose(1, 30)), (2, None)]:
        ranked_df = rank_documents(documents(spark, rows), documents(spark, [(1, "a")]))
        assert_rows(ranked_df.drop("text_key"), brute_force(rows, ["a"]))


def test_importance_ranks_query(spark, sample_tables):
    target = pq.read_table(f"{sample_tables}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in brute_force(read_stored_rows(sample_tables), target)
    ]
    assert_rows(queries.importance_ranks(spark, sample_tables), expected)


def test_resampling_reduces_kl_divergence(spark):
    def compute_distribution(texts: list[str]) -> list[float]:
        counts = Counter(
            zlib.crc32(word.encode()) % 50 for text in texts for word in text.split()
        )
        return [(counts[bucket] + 1) / (counts.total() + 50) for bucket in range(50)]

    features = HashedFeatures(n_buckets=50)
    target_text = "lemma proof " * 100
    texts = [target_text if n % 5 == 0 else "buy now " * 100 for n in range(50)]
    docs = documents(spark, list(enumerate([*texts, None])))
    target = documents(spark, [(0, target_text)])
    expected = sum(
        p * math.log(p / q)
        for p, q in zip(
            compute_distribution([target_text]), compute_distribution(texts)
        )
    )
    assert kl_divergence(docs, target, features) == pytest.approx(expected)
    assert (
        kl_divergence(resample(docs, target, features), target, features) < expected / 5
    )
    assert kl_divergence(documents(spark, []), documents(spark, []), features) == 0
