"""Test core operators for correctness and skew handling: a hot key must not end up in a single task."""

from collections import Counter
from itertools import accumulate
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from slicewright.operators import json_arrays
from slicewright.operators.chains import resolve_chain_roots
from slicewright.operators.components import label_connected_components
from slicewright.operators.limits import Limits
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.operators.newest import get_latest_positions_per_task, get_latest_rows
from slicewright.operators.packing import pack
from slicewright.operators.sequences import SEGMENT_COL, Sequences
from slicewright.plans.partitioning.requests import group_runs_by_file
from slicewright.session import BROADCAST_BYTES_KEY
from tests import plain
from tests.compare import assert_rows, collect_rows
from tests.conftest import LARGE_INPUT_CONF


def generate_skewed_rows(gap: int) -> list[tuple]:
    """Generate ``(key, pos, size)`` rows with one hot key, a frequent null key and two rare keys."""
    rng = Random(gap)
    return [
        (key, (n - 20) * gap + rng.randrange(gap), rng.randint(1, 30))
        for key, n_rows in [("hot", 900), (None, 40), ("a", 12), ("b", 1)]
        for n in range(n_rows)
    ]


def create_skewed_df(spark, gap: int = 2):
    return spark.createDataFrame(
        generate_skewed_rows(gap), "key string, at bigint, size bigint"
    )


@pytest.mark.parametrize("gap", [2, 10**12])
def test_long_sequences_are_split_into_bounded_ordered_segments(
    spark, as_if_large, gap
):
    rows = Sequences.of(create_skewed_df(spark, gap), ["key"], ["at"]).rows.collect()
    hot_key_segments = [
        row[SEGMENT_COL]
        for row in sorted(rows, key=itemgetter("at"))
        if row.key == "hot"
    ]
    assert hot_key_segments == sorted(hot_key_segments)
    assert max(Counter(hot_key_segments).values()) <= 24
    assert {row[SEGMENT_COL] for row in rows if row.key in ("a", "b")} == {None}


@pytest.mark.parametrize("gap", [2, 10**12])
def test_prefix_sums_and_lead_values_cross_segment_boundaries(spark, either_scale, gap):
    sequences = Sequences.of(create_skewed_df(spark, gap), ["key"], ["at"])
    expected_sums, expected_leads = [], []
    for rows in plain.groups(generate_skewed_rows(gap), itemgetter(0)).values():
        keys, positions, sizes = zip(*rows)
        expected_sums += zip(keys, positions, accumulate(sizes, initial=0))
        expected_leads += zip(keys, positions, [*sizes[1:], None])
    assert_rows(
        sequences.sums_before(n=F.col("size")).select("key", "at", "n"), expected_sums
    )
    assert_rows(
        sequences.with_next("next", "size").select("key", "at", "next.size"),
        expected_leads,
    )


def test_positions_can_span_full_bigint_range(spark, as_if_large):
    positions = [-(2**63), *range(30), 2**63 - 1]
    df = spark.createDataFrame([(1, pos) for pos in positions], "key int, at bigint")
    numbered_df = Sequences.of(df, ["key"], ["at"]).numbered("n")
    assert_rows(numbered_df.select("n", "at"), enumerate(positions))


@pytest.mark.parametrize(
    "limits", [Limits(25), Limits(60, 4), Limits(3000), Limits(0, 100)]
)
def test_packing_over_segment_tree_matches_reference(spark, as_if_large, limits):
    packed_df = pack(
        Sequences.of(create_skewed_df(spark), ["key"], ["at"]),
        F.col("size"),
        limits.budget(),
    )
    expected = [
        (*row, part_id, pos, sum(prev_row[2] for prev_row in part[:pos]))
        for rows in plain.groups(generate_skewed_rows(2), itemgetter(0)).values()
        for part_id, part in enumerate(
            plain.partition_records(
                rows, limits.max_bytes, limits.max_items, size=itemgetter(2)
            )
        )
        for pos, row in enumerate(part)
    ]
    assert_rows(packed_df, expected)


@pytest.mark.parametrize("options", [{}, {"size": -1}, {"size": 1, "unit": "kb"}])
def test_rejects_invalid_limits(options):
    with pytest.raises(ValueError):
        Limits.of(**options)


def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark, either_scale):
    names = {"hot": "H", None: "N", "unused": "U"}
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")
    joined_df = lookup(create_skewed_df(spark), lookup_df, ["key"])
    assert_rows(
        joined_df, [(*row, names.get(row[0])) for row in generate_skewed_rows(2)]
    )


def test_lookup_distributes_identical_hot_key_rows_across_partitions(spark):
    session = spark.newSession()
    for key, value in {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": False}.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    duplicates_df = session.range(3200, numPartitions=32).select(
        F.least("id", F.lit(0)).alias("id")
    )
    partition_counts = (
        lookup(duplicates_df, session.range(3), ["id"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 3200
    assert max(row["count"] for row in partition_counts) <= 3200 / 6


@pytest.mark.parametrize("n", [-1, 0, 5, 1100])
def test_get_latest_rows_per_key(spark, either_scale, n):
    df = spark.range(1500, numPartitions=5).select((F.col("id") < 3).alias("key"), "id")
    expected = []
    for key, ids in [(True, range(3)), (False, range(3, 1500))]:
        latest_ids = ids[-n:] if n > 0 else []
        expected += [
            (key, value, pos, len(latest_ids)) for pos, value in enumerate(latest_ids)
        ]
    assert_rows(get_latest_rows(df, ["key"], ["id"], n), expected)
    assert_rows(
        get_latest_rows(df.union(df), ["key"], ["id"], n, distinct=True), expected
    )


def test_get_latest_rows_without_keys(spark, either_scale):
    df = spark.range(100).select((F.col("id") % 50).alias("id"))
    assert_rows(
        get_latest_rows(df, [], ["id"], 2, distinct=True), [(48, 0, 2), (49, 1, 2)]
    )


def test_connected_components_of_path_and_star_graphs(spark, either_scale):
    chain = Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1060)),
        (-1, -2),
        (-2, -1),
    ]
    labels = collect_rows(
        label_connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    components = [
        {node for node, _ in rows}
        for rows in plain.groups(labels, itemgetter(1)).values()
    ]
    assert sorted(components, key=min) == sorted(
        plain.find_connected_components(edges), key=min
    )


def test_resolves_cyclic_and_acyclic_chains(spark, either_scale):
    links = {n: n + 1 for n in [*range(37), *range(100, 116)]}
    links |= {37: 20, 50: 50, 51: 50, **{n: 5 for n in range(200, 260)}}
    links_df = spark.createDataFrame(
        [(1, *link) for link in links.items()], "key int, node long, target long"
    )
    expected = [(1, node, *plain.resolve_chain(links, node)) for node in links]
    assert_rows(resolve_chain_roots(links_df, ["key"]), expected)


def test_preserves_long_and_deeply_nested_json_elements(spark, either_scale):
    nested_json = '[{"a":' * 6000 + "1" + "}]" * 6000
    texts = {
        1: f'[1, "{"é" * 9000}" ,2]',
        2: f"[1,{nested_json},2]",
        3: f"[1,{nested_json.replace('1', '1,')},2]",
    }
    blocks = [
        (key, n, text[n : n + 3000])
        for key, text in texts.items()
        for n in range(0, len(text), 3000)
    ]
    blocks_df = spark.createDataFrame(blocks, "file int, n int, block string")
    outcomes_df = json_arrays.JsonArrays.from_blocks(
        blocks_df, ["file"], "n", with_text=False
    ).outcomes()
    expected = [(1, "OK", 3), (2, "OK", 3), (3, "IO_OPERATION_FAILED", None)]
    assert_rows(outcomes_df.select("file", "status", "n_items"), expected)
    elements_df = json_arrays.JsonArrays.from_blocks(
        blocks_df, ["file"], "n"
    ).elements()
    assert_rows(
        elements_df.where("item_no = 1").drop("item_no"),
        [(1, f'"{"é" * 9000}"'), (2, nested_json)],
    )


def test_segments_respect_byte_limit_with_consecutive_large_rows(spark):
    df = spark.range(5000).selectExpr(
        "1 AS key", "id", "if(id BETWEEN 100 AND 199, 10L << 20, 1) AS size"
    )
    sequences = Sequences.of(df, ["key"], ["id"], n_bytes=F.col("size"))
    segments = plain.groups(
        collect_rows(sequences.rows.orderBy("id").select(SEGMENT_COL, "size")),
        itemgetter(0),
    )
    assert list(segments) == sorted(segments) and max(segments) < sequences.n_segments
    assert all(
        sum(size for _, size in segment[:-1]) <= 16 << 20
        for segment in segments.values()
    )


@pytest.mark.parametrize("size", ["200", "if(id = 5, 1 << 20, 10)"])
def test_skips_rescan_when_segments_cannot_exceed_byte_limit(spark, counted, size):
    df, rows_read = counted(
        spark.range(200_000).selectExpr("1 AS key", "id", f"{size} AS size")
    )
    sequences = Sequences.of(df, ["key"], ["id"], n_bytes=F.col("size"))
    assert sequences.segmented and rows_read.value == 200_000
    assert all(
        n_bytes <= 16 << 20
        for _, n_bytes in collect_rows(sequences.rows.groupBy(SEGMENT_COL).sum("size"))
    )


def test_size_based_segmentation_preserves_null_keys_null_sizes_and_duplicates(
    spark, as_if_large
):
    rows = [
        (key, n, size)
        for key, size in [(None, 3), (1, None), (2, 15), (2, 15)]
        for n in range(40)
    ]
    df = spark.createDataFrame(rows, "key long, pos long, size long")
    assert_rows(
        Sequences.of(df, ["key"], ["pos"], n_bytes=F.col("size")).rows.drop(
            SEGMENT_COL
        ),
        rows,
    )


def test_filter_invalidates_cached_totals(spark, as_if_large):
    sequence = Sequences.of(spark.range(60), [], ["id"]).totalled()
    filtered_sequence = sequence.with_rows(sequence.rows.where("id % 2 = 0"))
    assert_rows(sequence.numbered("n").select("id", "n"), [(n, n) for n in range(60)])
    assert_rows(
        filtered_sequence.numbered("n").select("id", "n"),
        [(2 * n, n) for n in range(30)],
    )


def test_runs_for_single_path_are_distributed_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, 0)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    requests_df = session.range(3000, numPartitions=1).selectExpr(
        "'OK' AS status",
        "'a' AS path",
        "id AS limit_bytes",
        "1L AS limit_items",
        "true AS include_header",
    )
    runs_df = group_runs_by_file(
        requests_df,
        materialize_with_size(
            session.sql("SELECT 'a' AS path, sequence(1, 1000) AS sizes")
        ),
    )
    partition_counts = [
        n
        for _, n in runs_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("ways")))
        .collect()
    ]
    assert (
        sum(partition_counts) == 3000
        and max(partition_counts) <= 3000 / 4
        and runs_df.count() < 100
    )


def test_summaries_stay_small_with_gigabyte_limit(spark, monkeypatch):
    summary_dfs = []
    original_summaries = Sequences.summaries
    monkeypatch.setattr(
        Sequences,
        "summaries",
        lambda *args: summary_dfs.append(original_summaries(*args)) or summary_dfs[-1],
    )
    sequence = Sequences.of(spark.range(600_000), [], ["id"])
    part_counts_df = (
        pack(sequence, F.lit(4096), Limits.of(1, "GB").budget())
        .groupBy("part_id")
        .count()
    )
    assert_rows(part_counts_df, [(0, 1 << 18), (1, 1 << 18), (2, 600_000 - (1 << 19))])
    assert [df.agg(F.max(F.length("_summary"))).first()[0] for df in summary_dfs] == [
        40
    ]


def test_prunes_older_positions_without_shuffle(spark, as_if_large):
    df = spark.range(600, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "id div 12 AS at"
    )
    positions_df = get_latest_positions_per_task(df, ["key"], ["at"], 4)
    assert_rows(
        positions_df,
        [
            (key, pos)
            for key in (None, 1, 2)
            for pos in [*range(21, 25), *range(46, 50)]
        ],
    )
    assert (
        "Exchange" not in positions_df._jdf.queryExecution().executedPlan().toString()
    )
