"""Test the shingle join against a brute-force all-pairs Jaccard comparison."""

import random
from itertools import combinations

import pytest

from slicewright.llm import queries
from slicewright.llm.jaccard import ShingleJoin, SimilarityConfig, drop_near_duplicates
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    min_id_in_component,
    generate_prose,
    read_stored_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(
    rows: list[tuple], similarity: SimilarityConfig
) -> tuple[list[frozenset], list[tuple[int, int]]]:
    sets = [shingles(text, similarity.width) for _, text in rows]
    pairs = combinations(enumerate(sets), 2)
    return sets, [
        (i, j)
        for (i, x), (j, y) in pairs
        if x & y and 100 * len(x & y) >= similarity.percent * len(x | y)
    ]


def expected_groups(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    sets, edges = brute_force(rows, similarity)
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, sets), min_id_in_component(ids, edges)))


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by repeatedly mutating earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, 60).split()]
    for _ in range(count):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["Up", "up", "É", "é"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity, scale",
    [(SimilarityConfig(3, 90), "as_if_large"), (SimilarityConfig(5, 80), "spark")],
)
def test_groups_and_edges_match_brute_force(spark, request, similarity, scale):
    request.getfixturevalue(scale)
    rows = edge_case_rows(
        *generate_near_duplicates(1, 120),
        *generate_near_duplicates(2, 40),
        "Two  WORDS",
        generate_prose(3, 30_000),
        generate_prose(3, 29_000),
    )
    join = ShingleJoin(documents(spark, rows), similarity, tile_rows=8)
    assert_rows(
        join.groups().select("doc_id", "n_shingles", "component_id"),
        expected_groups(rows, similarity),
    )

    sets, edges = brute_force(rows, similarity)
    distinct_set_edges = {
        (*sorted([sets.index(sets[i]), sets.index(sets[j])]),)
        for i, j in edges
        if sets[i] != sets[j]
    }
    assert_rows(
        join.links(),
        [
            (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
            for i, j in distinct_set_edges
        ],
    )


def test_large_near_duplicate_group_verifies_few_candidate_pairs(spark, monkeypatch):
    verified_pairs = []
    original_verify = ShingleJoin._verified

    def verify_spy(join, pairs_df):
        verified_pairs.extend(collect_rows(pairs_df))
        return original_verify(join, pairs_df)

    monkeypatch.setattr(ShingleJoin, "_verified", verify_spy)
    boundary_texts = [
        " ".join(f"w{n}" for n in range(length)) for length in (12, 11, 9)
    ]
    texts = [
        *boundary_texts,
        *(f"{generate_prose(1, 100)} ending{n}" for n in range(1500)),
    ]
    groups_df = ShingleJoin(
        documents(spark, list(enumerate(texts))), SimilarityConfig(3, 90)
    ).groups()
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 2), (2, 1), (3, 1500)])
    assert len(verified_pairs) == len(set(verified_pairs)) < 3000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (None, text),
        (None, other_text),
        (5, None),
        (6, None),
        (4, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs_df).toArrow()
    assert deduplicated.column_names == docs_df.columns
    assert_rows(deduplicated.select(["doc_id", "text"]), [rows[0], *rows[4:]])


def test_near_duplicate_groups_query_matches_brute_force(spark, sample_tables):
    result = queries.near_duplicate_groups(spark, sample_tables).drop("kept")
    assert_rows(
        result,
        expected_groups(read_stored_rows(sample_tables), SimilarityConfig(3, 90)),
    )


def test_handles_empty_input(spark):
    join = ShingleJoin(documents(spark, []), SimilarityConfig(width=3, percent=90))
    assert_rows(join.groups(), [])
    assert_rows(join.links(), [])
