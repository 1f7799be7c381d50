"""Test the sharded trie against a brute-force dictionary of all prefixes. All conversation turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slicewright.llm import prefix_trie
from slicewright.llm.prefix_trie import (
    NODE_KEY,
    TOTAL_COLUMNS,
    build_trie,
    conversation_paths,
)
from slicewright.llm.queries import build_trie_report
from slicewright.session import SEGMENT_ROWS_KEY
from tests.compare import assert_rows
from tests.plain import digest


def create_turns_df(spark, rows: list[tuple]):
    conflicting_columns = dict.fromkeys(
        ["count", "steps", "path", "depth", "n_tokens", "turn_key", "_key"],
        F.lit("extra"),
    )
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumns(conflicting_columns)


def group_conversations(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        key: tuple(turn[2:] for turn in sorted(turns))
        for key, turns in turns_by_conv.items()
        if key is not None
    }


def brute_force(paths: dict[int, tuple]) -> dict[tuple, tuple]:
    """Map each prefix to its node's column values, followed by the IDs of the conversations ending at that node."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    nodes = {}
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        n_leaves = sum(not children[other] for other in subtree)
        terminal_ids = [conv_id for conv_id in ids if paths[conv_id] == prefix]
        nodes[prefix] = (
            ids[0],
            len(prefix),
            parent,
            len(ids),
            len(children[prefix]),
            n_leaves,
            saved_tokens,
            terminal_ids,
        )
    return nodes


def branching_rows() -> list[tuple]:
    rng = random.Random(0)
    messages = [("user", "hi"), ("use", "rhi"), ("bot", "é語"), (None, ""), ("", None)]
    ids = rng.sample(range(-1000, 1000), 450)
    rows = [
        (conv_id, 3 * n, *rng.choice(messages))
        for conv_id in ids[:300]
        for n in range(rng.randint(1, 6))
    ]
    duplicates = [(conv_id, n, "user", "hi") for conv_id in ids[300:] for n in range(3)]
    ties = [
        (5000 + n, turn, *message)
        for n in range(3)
        for turn in (None, 1)
        for message in messages + messages[:n]
    ]
    long_conv_rows = [
        (conv_id, n, "bot", f"{n}" if n < 150 else "x" * conv_id)
        for conv_id in (6000, 90_000)
        for n in range(152)
    ]
    rows = [*rows, *duplicates, *ties, *long_conv_rows, (None, 0, "user", "nobody's")]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "shard_turns, scale", [(1 << 17, "spark"), (60, "as_if_large")]
)
def test_nodes_match_distinct_prefixes(spark, request, shard_turns, scale):
    request.getfixturevalue(scale)
    turns = create_turns_df(spark, branching_rows())
    expected = brute_force(group_conversations(branching_rows()))
    trie = build_trie(conversation_paths(turns), shard_turns)
    nodes = trie.with_texts(turns).select(
        *NODE_KEY, "parent_conv_id", *TOTAL_COLUMNS, "role", "text"
    )
    assert_rows(
        nodes,
        [
            (*node[:-1], *(prefix[-1] if prefix else [None] * 2))
            for prefix, node in expected.items()
        ],
    )
    assert_rows(
        trie.endings(),
        [(conv_id, *node[:2]) for node in expected.values() for conv_id in node[-1]],
    )


def test_duplicate_conversations_are_distributed_across_shards(spark):
    turns = create_turns_df(
        spark, [(n, 0, "user", "hi" if n % 3 else f"{n}") for n in range(3000)]
    )
    runs = build_trie(conversation_paths(turns), shard_turns=400).end_runs.where(
        "conv_id = 1"
    )
    n_ends, max_run_size = runs.agg(
        F.sum(F.size("ends")), F.max(F.size("ends"))
    ).first()
    assert n_ends == 2000 and max_run_size < 400


@pytest.mark.parametrize("sample_turns", [1, 200, 1 << 20])
def test_report_handles_empty_conversations_at_any_sample_size(
    spark, monkeypatch, sample_turns
):
    monkeypatch.setattr(prefix_trie, "_SAMPLE_TURNS", sample_turns)
    paths = conversation_paths(create_turns_df(spark, branching_rows()))
    paths = paths.withColumn(
        "steps", F.filter("steps", lambda _: F.col("conv_id") % 4 != 1)
    )
    expected_paths = {
        key: () if key > 0 and key % 4 == 1 else path
        for key, path in group_conversations(branching_rows()).items()
    }
    expected = [
        (*node, digest(",".join(map(str, terminal_ids))))
        for *node, terminal_ids in brute_force(expected_paths).values()
    ]
    assert_rows(build_trie_report(paths), expected)


@pytest.mark.parametrize("leg_turns", [1, 3])
def test_branches_and_endings_at_path_segment_boundaries(spark, monkeypatch, leg_turns):
    monkeypatch.setattr(prefix_trie, "_LEG_TURNS", leg_turns)
    nodes = brute_force(group_conversations(branching_rows())).values()
    expected = [
        (*node, digest(",".join(map(str, terminal_ids))))
        for *node, terminal_ids in nodes
    ]
    assert_rows(
        build_trie_report(conversation_paths(create_turns_df(spark, branching_rows()))),
        expected,
    )


def test_conversation_with_duplicate_turns_is_split_across_rows_and_shards(
    spark, monkeypatch
):
    session = spark.newSession()
    captured_splitters = []
    original_splitters = prefix_trie._splitters
    session.conf.set(SEGMENT_ROWS_KEY, 100)
    monkeypatch.setattr(
        prefix_trie,
        "_splitters",
        lambda *args: captured_splitters.append(original_splitters(*args))
        or captured_splitters[-1],
    )
    paths = conversation_paths(
        create_turns_df(
            session, [(2, None, "bot", "hm")] * 3000 + [(1, 0, "bot", "hm")] * 250
        )
    )
    assert paths.agg(F.max(F.size("steps"))).first()[0] == 100

    def build_expected_node(depth: int) -> tuple:
        parent = None if not depth else 1 + (depth > 251)
        saved_tokens = 2 * max(251 - max(depth, 1), 0)
        return (
            1 + (depth > 250),
            depth,
            parent,
            1 + (depth <= 250),
            int(depth < 3000),
            1,
            saved_tokens,
        )

    nodes = build_trie(paths, shard_turns=400).nodes
    assert_rows(
        nodes.select(*NODE_KEY, "parent_conv_id", *TOTAL_COLUMNS),
        map(build_expected_node, range(3001)),
    )
    assert sum(conv_id == 2 for _, conv_id in captured_splitters[-1]) >= 4


def test_uses_token_counts_from_column(spark):
    turns = create_turns_df(spark, [(n, 0, "user", "hi") for n in range(3)]).withColumn(
        "n_tokens", F.lit(50)
    )
    nodes = build_trie(conversation_paths(turns, F.col("n_tokens"))).nodes
    assert_rows(nodes.select("depth", "saved_tokens"), [(0, 100), (1, 100)])


def test_empty_input_produces_no_root_node(spark):
    assert_rows(build_trie_report(conversation_paths(create_turns_df(spark, []))), [])
