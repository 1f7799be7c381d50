"""Test the pigeonhole similarity join against the full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slicewright.llm import queries, subspaces
from slicewright.llm.embeddings import near_duplicates
from tests.compare import assert_rows
from tests.llm.corpus import min_id_in_component


def table(spark, rows: list[tuple]):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "1 AS node", "2 AS digest", "3 AS kept"
    )


def brute_force(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = min_id_in_component(
        list(range(len(unit_vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), min_id, min_id == i)
        for i, min_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "n_dims, threshold, scale", [(64, 0.9, "spark"), (13, 0.8, "as_if_large")]
)
def test_finds_each_similar_pair_exactly_once(spark, request, n_dims, threshold, scale):
    request.getfixturevalue(scale)
    rng = np.random.default_rng(n_dims)
    centroids = rng.normal(size=(150, n_dims))
    near_threshold = centroids.repeat(6, axis=0) + rng.normal(
        size=(900, n_dims)
    ) * math.sqrt(1 / threshold - 1)
    dense_cluster = centroids[0] + rng.normal(size=(500, n_dims)) * 0.01
    vectors = rng.permutation(
        np.vstack(
            [near_threshold, dense_cluster, near_threshold[:30], 3 * centroids[:30]]
        )
    )
    result = near_duplicates(
        table(spark, list(enumerate(vectors))), threshold, tile_hosts=100
    )
    assert_rows(result, brute_force(vectors, threshold))


def test_handles_invalid_extreme_and_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (21, [1e-310, 1e-310]),
        (None, [1.0, 1.1]),
    ]
    result = near_duplicates(
        table(spark, [*enumerate(invalid_vectors), *valid_rows, (22, [1.0, 1.0, 0.0])])
    )
    singletons = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), 22]]
    assert_rows(result, [*singletons, *((i, 3, 20, i == 20) for i, _ in valid_rows)])


def test_oversized_vectors_are_compared_exactly_without_inflating_other_vectors(spark):
    rng = np.random.default_rng(0)
    regular = rng.normal(size=(200, 8))
    oversized = rng.normal(size=(2, 50_000)).repeat(2, axis=0)
    oversized[1] += rng.normal(size=50_000) * 0.1
    oversized[3, 8:] = rng.normal(size=49_992)
    expected = [
        (200, 1, 200, True),
        (201, 1, 200, False),
        (202, 0, 202, True),
        (203, 0, 203, True),
    ]
    assert_rows(
        near_duplicates(table(spark, list(enumerate([*regular, *oversized])))),
        brute_force(regular, 0.9) + expected,
    )


def test_computes_cosine_similarity_only_for_candidate_pairs(monkeypatch):
    space = subspaces.Subspaces(64, 0.9, 8, 0)
    cosine_counts = []
    unit_vectors = subspaces.normalize_rows(
        np.random.default_rng(0).normal(size=(2048, 64))
    )
    unit_vectors = unit_vectors[np.argsort(space.grid(unit_vectors)[:, 0])]
    quantized = space.grid(unit_vectors)
    ones = np.ones(2048, int)
    points = subspaces.Points(np.arange(2048), ones, ones > 0, quantized, unit_vectors)

    def make_spy(product_fn):
        def spy(*operands):
            cosine_counts.append((result := product_fn(*operands)).size)
            return result

        return spy

    for name in "matmul", "vecdot":
        monkeypatch.setattr(np, name, make_spy(getattr(np, name)))
    subspaces.join_tile(space, 0, points, points)
    assert (
        sum(cosine_counts)
        == (space.probes(quantized, 0) @ space.targets(quantized, 0) >= 0).sum()
        < 0.01 * 2048**2
    )


@pytest.mark.parametrize("n_near", [0, 20, 900])
def test_candidate_mask_selects_only_points_with_near_neighbors(n_near):
    space = subspaces.Subspaces(64, 0.9, 8, 0)
    rng = np.random.default_rng(n_near)
    vectors = rng.normal(size=(2048, 64))
    vectors[:n_near] = vectors[0] + rng.normal(size=(n_near, 64)) * 0.25
    quantized = space.grid(subspaces.normalize_rows(vectors))
    candidate_nodes = set()
    for block_idx, block in enumerate(space.blocks):
        nodes = np.argsort(quantized[:, block.start])
        points = subspaces.QuantizedPoints(nodes, np.ones(2048, bool), quantized[nodes])
        candidate_nodes |= set(
            np.tile(nodes, 2)[
                subspaces.find_candidate_mask(space, block_idx, points, points)
            ]
        )
        empty_points = subspaces.QuantizedPoints(*(column[:0] for column in points))
        assert not subspaces.find_candidate_mask(
            space, block_idx, empty_points, points
        ).any()
        assert not subspaces.find_candidate_mask(
            space, block_idx, points, empty_points
        ).any()
    assert candidate_nodes == set(range(n_near))


def test_uses_exact_cosine_for_pairs_within_quantization_error_of_threshold(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64))).Q
    cosines = 0.9 + np.tile([[1e-12], [-1e-12]], (16, 1))
    vectors = np.vstack(
        [basis[:32], cosines * basis[:32] + np.sqrt(1 - cosines**2) * basis[32:]]
    )
    expected = brute_force(vectors, 0.9)
    assert [row[1] for row in expected] == [1, 0] * 32
    assert_rows(
        near_duplicates(table(spark, list(enumerate(vectors))), tile_hosts=3), expected
    )


def test_handles_empty_input(spark):
    assert near_duplicates(table(spark, [])).isEmpty()


def test_embedding_duplicates_query_matches_brute_force(spark, sample_tables):
    vectors = (
        pq.read_table(f"{sample_tables}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert_rows(
        queries.embedding_duplicates(spark, sample_tables),
        brute_force(np.array(vectors), 0.9),
    )
