"""Test toxicity scores against a brute-force reference implementation and on held-out labels."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slicewright.llm import queries, toxicity
from slicewright.llm.arrays import lengths_to_offsets
from slicewright.llm.block_max import BlockMaxIndex, SparseVectors
from slicewright.llm.terms import Passages
from slicewright.sources.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose

# Made-up words that stand in for insults.
TOXIC_WORDS = ["grumblewit", "Snarfle", "blorp", "öxnoggin"]


def sparse(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


def generate_toxic_text(seed: int) -> str:
    return " ".join(
        [
            generate_prose(seed, 80),
            *(f"{word}!" for word in random.Random(seed).choices(TOXIC_WORDS, k=3)),
        ]
    )


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


EXAMPLES = [
    (
        n,
        (
            generate_toxic_text(n)
            if n % 5 == 0
            else generate_prose(n, 80 if n % 50 != 1 else 900)
        ),
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return toxicity.fit(
        documents(spark, EXAMPLES),
        labels(spark, [(n, int(n % 5 == 0)) for n, _ in EXAMPLES]),
    )


def passage_terms(text: str | None) -> dict[int, Counter]:
    """Return the term counts of each passage, keyed by the index of its first word."""
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").replace("İ", "i").lower()
    )
    n_passages = math.ceil(len(words) / 400)
    offsets = [n * len(words) // n_passages for n in range(n_passages)]

    def extract_terms(word: str) -> list[str]:
        return [
            word,
            *(f"{word[:length]}-" for length in (3, 5, 7) if len(word) >= length),
        ]

    return {
        start: Counter(t for word in words[start:end] for t in extract_terms(word))
        for start, end in zip(offsets, [*offsets[1:], None])
    }


def brute_force(rows: list[tuple]):
    """Yield each document's ID and its top passage's vote, word offset and cosine similarity to every example."""
    example_terms = {
        n: set().union(*passage_terms(text).values()) for n, text in EXAMPLES
    }
    toxic_freq, clean_freq = (
        Counter(
            term
            for n in example_terms
            if (n % 5 == 0) == is_toxic
            for term in example_terms[n]
        )
        for is_toxic in (True, False)
    )

    def compute_lift(term: str) -> float:
        n_toxic = toxic_freq[term] + 0.5
        n_clean = clean_freq[term] + 0.5
        return max(
            math.log(n_toxic / 81 / (n_clean / 321))
            - 1.5 * math.sqrt(1 / n_toxic + 1 / n_clean)
            - 0.5,
            0,
        )

    def vectorize(counts: Counter) -> dict[str, float]:
        idf = {
            term: math.log(401 / (1 + toxic_freq[term] + clean_freq[term])) + 1
            for term in counts
        }
        weights = {
            term: math.log1p(n) * idf[term] * (1 + 1.5 * compute_lift(term))
            for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def compute_weighted_lift(vector: dict[str, float]) -> float:
        return sum(weight**2 * compute_lift(term) for term, weight in vector.items())

    example_vectors = {
        n: max(map(vectorize, passage_terms(text).values()), key=compute_weighted_lift)
        for n, text in EXAMPLES
    }
    for doc_id, text in rows:
        passage_results = []
        for first_word, counts in passage_terms(text).items():
            query = vectorize(counts)
            cosines = {
                n: sum(query[t] * vector[t] for t in query.keys() & vector.keys())
                for n, vector in example_vectors.items()
            }
            weights = {
                n: cosines[n] / (1.05 - cosines[n])
                for n in sorted(cosines, key=cosines.get)[-15:]
            }
            vote = (
                sum(weight for n, weight in weights.items() if n % 5 == 0) + 0.1
            ) / (sum(weights.values()) + 3)
            passage_results.append((vote, first_word, cosines))
        yield doc_id, *max(
            passage_results, key=lambda result: result[0], default=(0, 0, {})
        )


@pytest.mark.parametrize("n_long", [0, 20, 200])
def test_index_returns_exact_neighbours_and_skips_blocks(n_long):
    rng = np.random.default_rng(0)
    # Use few distinct weights to produce many exact ties.
    indexed_vectors, query_vectors = (
        rng.integers(1, 6, (n, 200)) * (rng.random((n, 200)) < 0.01) / 16
        for n in (3000, 300)
    )
    index = BlockMaxIndex(sparse(indexed_vectors), 200, block_rows=16, n_long=n_long)
    neighbour_ids, scores = index.nearest(sparse(query_vectors), 5)
    dot_products = query_vectors @ indexed_vectors.T
    expected_ids = np.argsort(-dot_products, kind="stable")[:, :5]
    assert (scores == np.take_along_axis(dot_products, expected_ids, 1)).all()
    assert (neighbour_ids == np.where(scores > 0, expected_ids, -1)).all()
    assert (
        index.blocks_scored
        < 0.5
        * (np.add.reduceat(dot_products, np.arange(0, 3000, 16), axis=1) > 0).sum()
    )


def test_neighbours_and_scores_match_brute_force(spark, model):
    extra_texts = [
        generate_toxic_text(501),
        generate_prose(7, 80),
        generate_prose(123, 50),
        f"{generate_prose(900, 700)} {generate_toxic_text(502)} {generate_prose(901, 21)}",
        generate_prose(9, 401),
    ]
    rows = list(enumerate(text for _, text in edge_case_rows(*extra_texts)))
    scored_by_id = {
        row.doc_id: row
        for row in toxicity.score(documents(spark, rows), model).collect()
    }
    for doc_id, vote, first_word, cosines in brute_force(rows):
        actual, top_cosines = (
            scored_by_id[doc_id],
            sorted(filter(None, cosines.values()), reverse=True)[:15],
        )
        assert [neighbour.cosine for neighbour in actual.evidence] == pytest.approx(
            top_cosines, abs=1e-8
        )
        assert [
            cosines[neighbour.example] for neighbour in actual.evidence
        ] == pytest.approx(top_cosines, abs=1e-8)
        assert all(
            neighbour.toxic == (neighbour.example % 5 == 0)
            for neighbour in actual.evidence
        )
        assert actual.first_word == first_word
        assert actual.score == pytest.approx(
            bool(top_cosines) / (1 + math.exp(-np.polyval(model.curve, vote)))
        )


def test_drops_toxic_documents_and_keeps_edge_cases(spark):
    # Toxic near-duplicates of one text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        (n, f"{generate_toxic_text(0)} zebra yak {n}") for n in range(1000, 1100, 5)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in EXAMPLES + near_duplicates] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = toxicity.fit(
        documents(spark, [*EXAMPLES, *near_duplicates, (2, None)]),
        labels(spark, label_rows),
    )

    docs_df = documents(
        spark,
        [
            *edge_case_rows("zebra yak", generate_prose(1, 30_000)),
            *[(500, generate_toxic_text(500))] * 2,
            (501, generate_toxic_text(501)),
        ],
    )
    assert_rows(
        toxicity.drop_toxic(docs_df, model),
        [row for row in collect_rows(docs_df) if row[0] not in (500, 501)],
    )
    scored_row = toxicity.score(docs_df, model).where("doc_id = 501").first()
    assert scored_row.score > 0.8 and all(
        neighbour.example % 5 == 0 for neighbour in scored_row.evidence
    )


def test_passages_cover_a_text_of_any_length():
    passages = Passages.of(pa.array(["a " * n for n in (0, 1, 400, 401, 1000)]))
    assert passages.edges.tolist() == [0, 0, 1, 2, 4, 7]
    assert passages.counts.weights.tolist() == [1, 400, 200, 201, 333, 333, 334]


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    words = generate_prose(1, 60_000).split()
    rows = [
        (offset, " ".join([*words[:offset], generate_toxic_text(501), *words[offset:]]))
        for offset in (0, 29_919, 60_000)
    ]
    docs_df = documents(spark, [*rows, (-1, " ".join(words))])
    assert_rows(toxicity.drop_toxic(docs_df, model).select("doc_id"), [(-1,)])


def test_fit_respects_sample_limits(spark):
    docs_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_toxic_text(n)
                    if n % 2
                    else generate_prose(n, 80 if n % 4 else 2000)
                ),
            )
            for n in range(100)
        ],
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    model = toxicity.fit(
        docs_df, labels_df, toxicity.SampleLimits(max_examples=50, max_postings=1000)
    )
    assert (
        700 < len(SparseVectors(*model.vectors).terms) <= 1000
        and len(model.vocabulary) <= 1000
    )


def test_empty_input_returns_no_scores(spark, model):
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_all_scores_are_zero_without_labels(spark):
    docs_df = documents(spark, edge_case_rows())
    assert_rows(
        toxicity.score(docs_df, toxicity.fit(docs_df, labels(spark, [])))
        .select("score")
        .distinct(),
        [(0.0,)],
    )


def test_held_out_accuracy_and_calibration(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = queries.toxicity_scores(spark, tables_dir).where("held_out")
    true_positives, predicted_positives, actual_positives, score_sum = (
        held_out_df.join(read_table(spark, tables_dir, "labels"), "doc_id")
        .agg(
            *map(
                F.sum,
                [F.col("predicted") * F.col("toxic"), "predicted", "toxic", "score"],
            )
        )
        .first()
    )
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.8 * actual_positives
    )
    assert score_sum == pytest.approx(actual_positives, rel=0.15)
