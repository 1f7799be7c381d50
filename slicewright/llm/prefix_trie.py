"""A prefix trie of conversation turns, for finding shared prefixes and the tokens saved by computing each once.

Each conversation is encoded as a *path* of hashes, one per turn. Paths are range-partitioned into shards
by sampled *splitters*, which are broadcast and form the *boundary trie*. Any node whose conversations
span two shards is a prefix of the splitter between them. Nodes outside the boundary trie are therefore
computed in one pass over one sorted shard, and boundary nodes by summing per-shard partial aggregates.

Splitters include the conversation id, so even duplicate conversations are spread across shards. So are
the turns of a very long conversation; see the ``legs`` module.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicewright.llm.legs import KEY_BYTES, PathSegments, concat_keys, hash_key
from slicewright.llm.tasks import map_batches, cache_per_worker, get_partition_count
from slicewright.operators.batches import (
    Batches,
    rows_to_batches,
    extend_schema,
    group_batches,
    append_columns,
)
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize, measured
from slicewright.session import segment_rows

NODE_KEY = ["conv_id", "depth"]
TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARD_TURNS = 1 << 17

_LEG_TURNS = 1 << 10
_SAMPLES_PER_SHARD = 16
# Caps the size of the sample, and so of the boundary trie. Reaching the cap gives fewer, larger shards.
_SAMPLE_TURNS = 1 << 20
_SHARD_NODE_SCHEMA = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, turn_key binary, ends array<long>, skeleton_no long, parent_no long, leg long"""


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    ``nodes`` has one row per node, including the root at ``depth`` 0:

    - ``conv_id``, the smallest member id, which with ``depth`` forms the key; ``parent_conv_id`` is the parent's;
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in the subtree;
    - ``saved_tokens``: the last turn's token count times ``n_convs - 1``, summed over all nodes in the subtree;
    - ``turn_key``, the hash of the last turn, and ``ends``, the sorted ids of members that end at the node.

    An unbounded number of conversations can end at a boundary node, so its ``ends`` is null. The ids are
    stored in ``end_runs`` instead, as rows of ``NODE_KEY`` and ``ends`` with non-overlapping ranges.
    """

    nodes: DataFrame
    end_runs: DataFrame

    def endings(self) -> DataFrame:
        """Return each conversation id as ``member``, with the ``NODE_KEY`` of its terminal node."""
        return (
            self.nodes.select(*NODE_KEY, "ends")
            .union(self.end_runs)
            .select(F.explode("ends").alias("member"), *NODE_KEY)
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of each node's last turn (null for the root)."""
        texts = (
            _normalize_turns(turns)
            .select(_turn_key(), "role", "text")
            .dropDuplicates(["turn_key"])
        )
        return lookup(
            self.nodes, materialize_with_size(texts, materialize), ["turn_key"]
        )


def conversation_paths(turns: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Group ``conv_id, turn, role, text`` rows by ``conv_id, part`` into ``steps`` of ``turn_key`` and ``n_tokens``.

    A turn's key is 128 bits of the SHA-256 of its role and text, treating nulls as empty strings. ``n_tokens``
    defaults to the text's length in UTF-8 bytes. Turns are ordered by ``turn`` (nulls first), then by role and
    text; text is shuffled only to break such ties. Duplicate rows count as repeated turns, and rows with a null
    ``conv_id`` are dropped. Conversations are split into parts of ``segment_rows`` turns, numbered from 0.
    """
    n_tokens = F.zeroifnull(
        F.octet_length("text") if n_tokens is None else n_tokens
    ).cast("long")
    # A unique row id allows even duplicate rows to be spread across segments.
    turns = _normalize_turns(
        turns,
        n_tokens.alias("n_tokens"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    ties = turns.groupBy("conv_id", "turn").count().where(F.col("count") > 1)
    tiebreaker = F.when(F.col("count").isNotNull(), F.struct("role", "text"))
    step = F.struct(_turn_key(), "n_tokens").alias("step")
    steps_df = lookup(turns, ties, ["conv_id", "turn"]).select(
        "conv_id", "turn", tiebreaker.alias("tie"), "row_no", step
    )
    ordered = Sequences.of(
        steps_df, ["conv_id"], ["turn", "tie", "row_no"], within=turns
    )
    part = F.lit(0).cast("long")
    if ordered.segmented:
        steps_df = ordered.numbered("place")
        part = F.floor(F.col("place") / segment_rows(turns.sparkSession))
    steps = F.sort_array(F.collect_list(F.struct("turn", "tie", "step")))["step"]
    return (
        steps_df.withColumn("part", part)
        .groupBy("conv_id", "part")
        .agg(steps.alias("steps"))
    )


def build_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """Build the prefix trie from the output of ``conversation_paths``.

    The result does not depend on ``shard_turns`` or on how paths are split into parts.
    A conversation with no steps ends at the root. Empty input produces no nodes, not even a root.
    """
    segments = PathSegments(min(segment_rows(paths.sparkSession), _LEG_TURNS))
    total_weight = F.zeroifnull(F.sum(_path_weight()))
    paths = paths.select(
        "conv_id", "part", concat_keys(F.col("steps.turn_key")), "steps.n_tokens"
    )
    paths, stats = measured(
        paths, materialize, weight=total_weight, n_long=F.count_if(segments.is_long())
    )
    if not stats["n_long"]:
        trie = _build_sharded_trie(paths.drop("part"), stats["weight"], shard_turns)
        return PrefixTrie(trie.nodes.drop("leg"), trie.end_runs.drop("leg"))

    is_tail = F.col("leg") > 0
    paths, stats = measured(
        segments.cut(paths),
        materialize,
        weight=total_weight,
        later=F.sum(_path_weight() * is_tail.cast("int")),
    )
    tail_trie = _build_sharded_trie(paths.where(is_tail), stats["later"], shard_turns)
    segment_trie = _build_sharded_trie(
        segments.with_amounts_beyond(paths, tail_trie.nodes),
        stats["weight"],
        shard_turns,
    )
    return PrefixTrie(
        segments.stitched(segment_trie.nodes), segments.true_ends(segment_trie.end_runs)
    )


def _build_sharded_trie(paths: DataFrame, weight: int, shard_turns: int) -> PrefixTrie:
    """Build a trie from paths or path segments that each fit in a single row."""
    spark = paths.sparkSession
    splitters = _splitters(
        paths, weight, get_partition_count(spark, weight, shard_turns)
    )
    get_boundary_trie = cache_per_worker(spark, splitters, BoundaryTrie.of)
    schema = StructType.fromDDL(_SHARD_NODE_SCHEMA)

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            sort_keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            yield append_columns(
                batch,
                {
                    "shard": np.fromiter(
                        map(get_boundary_trie().shard_of, sort_keys), np.int32
                    )
                },
            )

    def traverse_shards(batches: Batches) -> Batches:
        for (shard,), shard_batches in group_batches(batches, ["shard"]):
            rows = (row for batch in shard_batches for row in batch.to_pylist())
            yield from rows_to_batches(
                _traverse_shard(rows, shard, get_boundary_trie()), schema
            )

    assigned = map_batches(paths, assign_shards, extend_schema(paths, "shard int"))
    shards = assigned.repartitionById(len(splitters) + 1, "shard").sortWithinPartitions(
        "shard", "path", "conv_id"
    )
    return _merge_boundary_nodes(
        materialize(map_batches(shards, traverse_shards, schema))
    )


class BoundaryTrie(NamedTuple):
    """The sorted ``(path, conv_id)`` lower bounds of all shards but the first, and the trie of those paths.

    ``children`` maps a parent's node id and a turn key to the child's node id. The root has id 0.
    """

    splitters: list[tuple[bytes, int]]
    children: dict[tuple[int, bytes], int]

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> Self:
        children = {}
        for path, _ in splitters:
            node_id = 0
            for key in _split_path_keys(path):
                node_id = children.setdefault((node_id, key), len(children) + 1)
        return cls(splitters, children)

    def shard_of(self, sort_key: tuple[bytes, int]) -> int:
        return bisect_right(self.splitters, sort_key)

    def path_after(self, shard: int) -> bytes | None:
        return self.splitters[shard][0] if shard < len(self.splitters) else None


@dataclass(slots=True)
class _OpenNode:
    """Running aggregates for a node on the current path of a shard traversal."""

    conv_id: int
    turn_key: bytes | None
    n_tokens: int
    skeleton_no: int | None
    leg: int = 0
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[dict] = field(default_factory=list)


def _traverse_shard(
    rows: Iterable[dict], shard: int, boundary_trie: BoundaryTrie
) -> Iterator[dict]:
    """Yield a sorted shard's complete nodes and partial boundary nodes as ``_SHARD_NODE_SCHEMA`` rows."""
    stack = []
    for row in rows:
        keys = _split_path_keys(row["path"])
        conv_id = row["conv_id"]
        segment = row.get("leg", 0)
        stack = stack or [_OpenNode(conv_id, None, 0, 0)]
        yield from _close_nodes(stack, _count_shared_nodes(stack, keys), for_good=True)
        for key, n_tokens in zip(
            keys[len(stack) - 1 :], row["n_tokens"][len(stack) - 1 :]
        ):
            stack.append(
                _OpenNode(
                    conv_id,
                    key,
                    n_tokens,
                    boundary_trie.children.get((stack[-1].skeleton_no, key)),
                    segment,
                )
            )
        stack[-1].ends.append(conv_id)
        stack[-1].n_convs += 1
        stack[-1].n_leaves += row.get("more_leaves", 0)
        stack[-1].saved_tokens += row.get("more_saved", 0)
    next_path = boundary_trie.path_after(shard)
    yield from _close_nodes(
        stack,
        (
            0
            if next_path is None
            else _count_shared_nodes(stack, _split_path_keys(next_path))
        ),
        for_good=True,
    )
    yield from _close_nodes(stack, 0, for_good=False)


def _count_shared_nodes(stack: list[_OpenNode], keys: list[bytes]) -> int:
    """Count the open nodes that lie on the path ``keys``, including the root."""
    mismatches = (
        depth
        for depth, (node, key) in enumerate(zip(stack[1:], keys), 1)
        if node.turn_key != key
    )
    return next(mismatches, min(len(stack), len(keys) + 1))


def _close_nodes(stack: list[_OpenNode], n_keep: int, for_good: bool) -> Iterator[dict]:
    """Pop nodes until ``n_keep`` remain, rolling each node's aggregates up into its parent.

    Only the shard with a node's last member closes it with ``for_good=True``. That shard counts the node as a child
    and, if childless, a leaf, and subtracts the one copy that isn't saved. This keeps partial aggregates additive.
    """
    while len(stack) > n_keep:
        node = stack.pop()
        node.n_leaves += for_good and not node.n_children
        node.saved_tokens += (node.n_convs - for_good) * node.n_tokens
        yield from ({**child, "parent_conv_id": node.conv_id} for child in node.waiting)
        row = {
            name: getattr(node, name)
            for name in (
                "conv_id",
                *TOTAL_COLUMNS,
                "turn_key",
                "ends",
                "skeleton_no",
                "leg",
            )
        }
        row["depth"] = len(stack)
        if not stack:
            yield row
            return
        parent = stack[-1]
        parent.conv_id = min(parent.conv_id, node.conv_id)
        parent.n_convs += node.n_convs
        parent.n_children += for_good
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        if parent.skeleton_no is None:
            parent.waiting.append(row)
        else:
            yield {**row, "parent_no": parent.skeleton_no}


def _merge_boundary_nodes(shard_nodes: DataFrame) -> PrefixTrie:
    """Merge each boundary node's partial aggregates, and join its ``conv_id`` to its children and end runs."""
    partials = shard_nodes.where(F.col("skeleton_no").isNotNull())
    aggs = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    ]
    merged = materialize_with_size(
        partials.groupBy("skeleton_no", "parent_no", "depth", "turn_key", "leg").agg(
            *aggs
        )
    )
    boundary_ids = merged.select("skeleton_no", "conv_id")

    nodes = shard_nodes.where(F.col("skeleton_no").isNull()).unionByName(
        merged.rows, allowMissingColumns=True
    )
    parent_id = F.coalesce("parent_conv_id", "named").alias("parent_conv_id")
    nodes = lookup(nodes, boundary_ids.named("parent_no", "named"), ["parent_no"])
    end_runs = lookup(
        partials.where(F.size("ends") > 0).drop("conv_id"),
        boundary_ids,
        ["skeleton_no"],
    )
    nodes = nodes.select(
        *NODE_KEY, parent_id, *TOTAL_COLUMNS, "turn_key", "ends", "leg"
    )
    return PrefixTrie(nodes, end_runs.select(*NODE_KEY, "ends", "leg"))


def _splitters(paths: DataFrame, weight: int, n_shards: int) -> list[tuple[bytes, int]]:
    """Choose evenly spaced shard boundaries from a sample of paths weighted by length."""
    uniform = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 53)) / float(1 << 53)
    rate = min(n_shards * _SAMPLES_PER_SHARD, _SAMPLE_TURNS) / max(weight, 1)
    candidates = paths.where(
        (uniform < _path_weight() * rate)
        & (_path_weight() <= _SAMPLE_TURNS // _SAMPLES_PER_SHARD)
    )
    candidates = candidates.withColumn("turn", F.xxhash64("conv_id", "conv_id"))
    sizes = (
        candidates.select("turn", _path_weight().alias("weight"))
        .orderBy("turn")
        .limit(_SAMPLE_TURNS)
        .toArrow()
    )
    n_samples = np.searchsorted(
        np.cumsum(sizes["weight"].to_numpy()), _SAMPLE_TURNS, side="right"
    )
    if not n_samples:
        return []
    sample = (
        candidates.where(F.col("turn") <= sizes["turn"][n_samples - 1].as_py())
        .select("path", "conv_id")
        .toArrow()
    )
    sample = sorted(zip(*sample.to_pydict().values()))
    return sorted(
        {sample[shard * len(sample) // n_shards] for shard in range(1, n_shards)}
    )


def _path_weight() -> Column:
    return F.size("n_tokens").cast("long") + 1


def _split_path_keys(path: bytes) -> list[bytes]:
    return [path[start : start + KEY_BYTES] for start in range(0, len(path), KEY_BYTES)]


def _normalize_turns(turns: DataFrame, *extra_cols: Column) -> DataFrame:
    text_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", *text_cols, *extra_cols
    )


def _turn_key() -> Column:
    # Length-prefix the role so that different (role, text) pairs never concatenate to the same string.
    return hash_key(
        F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    ).alias("turn_key")
