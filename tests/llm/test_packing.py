"""Tests that sequence packing preserves every token, leaves no gaps and uses a near-minimal number of bins."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slicewright.llm import queries
from slicewright.llm.genetic import Island, lower_bound
from slicewright.llm.packing import (
    _ISLAND_SCHEMA,
    EvolutionConfig,
    _run_epoch,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import edge_case_rows, documents, generate_prose, read_stored_rows
from tests.llm.test_tokens import TOKENIZER, library, packed


def expected_pieces(rows: list[tuple], capacity: int):
    for doc_id, text in rows:
        ids = [*library()(text or ""), 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, packed(ids[start:end])


def count_gapless_sequences(placements, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(placements.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def min_bin_count(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(loads)
    candidates = {
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(sizes[1:], candidate)
        for candidate in candidates
        if max(candidate) <= 20
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_crossover_produces_valid_packings_and_lower_bound_holds(sizes):
    island = Island(np.array(sizes), 20, np.random.default_rng(0))
    parents = island.founders(2)
    for packing in [
        *parents,
        island.crossover(*parents),
        island.crossover(*parents[::-1]),
    ]:
        loads = island.loads(packing)
        assert packing.min() == 0 and 0 < loads.min() and loads.max() <= 20
    assert -(-sum(sizes) // 20) <= lower_bound(island.sizes, 20) <= min_bin_count(sizes)


def test_evolution_finds_optimal_bin_count_for_small_inputs():
    rng = np.random.default_rng(0)
    for sizes in rng.integers(3, 12, (150, 8)):
        island = Island(sizes, 20, rng)
        assert island.cost(island.evolve(island.founders(5), 200)[0])[
            0
        ] == min_bin_count(sizes.tolist())


def test_elite_migrates_one_island_per_epoch(spark):
    suboptimal, elite = (
        np.array(bins, np.int32).tobytes() for bins in ([0, 1, 2, 3], [0, 0, 1, 1])
    )
    islands = spark.createDataFrame(
        [(0, n, [5] * 4, [suboptimal if n else elite]) for n in range(3)],
        _ISLAND_SCHEMA,
    )
    for epoch in range(3):
        # With no offspring (children=0), only migration can improve an island.
        islands = _run_epoch(
            islands, 10, EvolutionConfig(islands=3, population=1, children=0), epoch
        )
        populations = islands.where(F.col("sizes").isNotNull()).collect()
        assert {row.island for row in populations if row.packings == [elite]} == set(
            range(epoch + 1)
        )


def test_evolution_beats_best_fit_decreasing():
    rng = np.random.default_rng(1)
    island = Island(rng.integers(20, 101, 500), 150, rng)
    initial_population = island.founders(5)
    evolved = island.evolve(initial_population, 1500)[0]
    assert island.cost(evolved) <= min(map(island.cost, initial_population))
    assert (
        island.cost(evolved)[0]
        <= lower_bound(island.sizes, 150) + 1
        < island.cost(initial_population[0])[0]
    )


def test_sequences_preserve_all_tokens_for_edge_cases(spark):
    rows = edge_case_rows(generate_prose(1, 3000), " a" * 63, " a" * 64, " a" * 127)
    placements_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), TOKENIZER, 64, 2),
        64,
        EvolutionConfig(shard_pieces=100),
    )
    table = placements_df.toArrow()
    assert_rows(
        table.drop_columns(["sequence_id", "offset"]), expected_pieces(rows, 64)
    )
    count_gapless_sequences(table, 64)
    sequences = dict(
        collect_rows(assemble_sequences(placements_df).select("sequence_id", "ids"))
    )
    for chunk in table.to_pylist():
        assert sequences[chunk["sequence_id"]].startswith(
            chunk["ids"], 4 * chunk["offset"]
        )


def test_sharded_packing_of_skewed_lengths_is_near_optimal_and_deterministic(spark):
    length = F.when(F.col("id") % 3 == 0, 300).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(700)) + 1
    )
    chunks_df = spark.range(6000).withColumns(
        {"length": length, "rank": F.lit("x"), "offset": F.lit("x")}
    )
    placements = pack_chunks(
        chunks_df, 1024, EvolutionConfig(shard_pieces=1500)
    ).toArrow()
    assert (
        placements.column_names == ["id", "length", "rank", "sequence_id", "offset"]
        and len(placements) == 6000
    )
    assert count_gapless_sequences(placements, 1024) <= 1.01 * lower_bound(
        placements["length"].to_numpy(), 1024
    )
    assert_rows(
        pack_chunks(chunks_df.repartition(5), 1024, EvolutionConfig(shard_pieces=1500)),
        collect_rows(placements),
    )


def test_packed_sequences_query(spark, sample_tables):
    result = queries.packed_sequences(spark, sample_tables).toArrow()
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in expected_pieces(read_stored_rows(sample_tables), 1024)
    ]
    assert_rows(
        result.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    assert (
        count_gapless_sequences(result, 1024)
        <= lower_bound(result["length"].to_numpy(), 1024) + 1
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()
    for length in "NULL", "0", "11":
        with pytest.raises(ValueError):
            pack_chunks(spark.sql(f"SELECT CAST({length} AS INT) AS length"), 10)
