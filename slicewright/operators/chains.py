"""Resolve chains of linked nodes to their terminal node or cycle.

Both strategies use pointer doubling, so the number of passes is logarithmic in the longest chain.
Groups that fit in a task are resolved in memory, many at a time; larger groups use joins.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.operators.batches import Batches, extend_schema, append_columns
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.scratch import materialize, measured
from slicewright.session import segment_rows


def resolve_chain_roots(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Follow ``node -> target`` links (both bigint) within each key. A node has at most one link.

    Returns ``node, root, depth, cyclic`` per link. If the chain terminates, ``root`` is its last
    node and ``depth`` is the number of hops to it. If it reaches a cycle, ``root`` is the cycle's
    smallest node and ``depth`` is the number of hops to the cycle.
    """
    links = links.select(*keys, "node", "target")
    large_keys = (
        links.groupBy(*keys)
        .count()
        .where(F.col("count") > segment_rows(links.sparkSession))
    )
    large_keys = materialize_with_size(large_keys)
    if not large_keys.n_bytes:
        return _resolve_in_memory(links, keys)
    tagged_links = lookup(links, large_keys, keys)
    small_groups = tagged_links.where(F.isnull("count")).drop("count")
    large_groups = tagged_links.where(F.isnotnull("count")).drop("count")
    return _resolve_in_memory(small_groups, keys).unionByName(
        _resolve_with_joins(large_groups, keys)
    )


def _resolve_in_memory(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    def resolve_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            group_ids = pc.list_parent_indices(batch["links"]).to_numpy()
            nodes, targets = (
                field.to_numpy() for field in batch["links"].flatten().flatten()
            )
            yield append_columns(
                batch.select(keys).take(group_ids),
                _resolve_root_arrays(group_ids, nodes, targets),
            )

    groups = links.groupBy(*keys).agg(
        F.collect_list(F.struct("node", "target")).alias("links")
    )
    fields = "node bigint, root bigint, depth bigint, cyclic boolean"
    return groups.mapInArrow(
        resolve_partition, extend_schema(links.select(*keys), fields)
    )


def _resolve_root_arrays(
    group_ids: np.ndarray, nodes: np.ndarray, targets: np.ndarray
) -> dict[str, np.ndarray]:
    ids, codes = np.unique(np.concatenate([nodes, targets]), return_inverse=True)
    node_keys, inverse = np.unique(
        np.tile(group_ids, 2) * len(ids) + codes, return_inverse=True
    )
    source, destination = inverse.reshape(2, -1)
    indices = np.arange(len(node_keys))
    successor = indices.copy()
    successor[source] = destination
    passes = range(int(np.bincount(group_ids).max()).bit_length())

    # Treat terminal nodes as self-loops, so that every node reaches a cycle after enough hops.
    ancestor, min_node = successor, indices
    for _ in passes:
        ancestor, min_node = ancestor[ancestor], np.minimum(
            min_node, min_node[ancestor]
        )
    root = min_node[ancestor]
    depth = np.ones(len(node_keys), np.int64)
    depth[ancestor] = 0
    for _ in passes:
        successor, depth = successor[successor], depth + depth[successor]
    return {
        "node": nodes,
        "root": ids[node_keys[root[source]] % len(ids)],
        "depth": depth[source],
        "cyclic": np.isin(root[source], source),
    }


def _resolve_with_joins(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    cyclic_paths = _advance_pointers(links, keys).where(~F.col("ended"))
    cycle_nodes = cyclic_paths.select(*keys, F.col("target").alias("node")).distinct()
    cycles = cyclic_paths.join(cycle_nodes, [*keys, "node"]).select(
        *keys, "node", "least"
    )
    cycles = materialize(cycles.withColumnRenamed("least", "cycle"))

    acyclic_paths = _advance_pointers(
        links.join(cycles, [*keys, "node"], "left_anti"), keys
    )
    acyclic_paths = lookup(
        acyclic_paths, cycles.withColumnRenamed("node", "target"), [*keys, "target"]
    )
    return acyclic_paths.unionByName(cycles, allowMissingColumns=True).select(
        *keys,
        "node",
        F.coalesce("cycle", "target").alias("root"),
        F.zeroifnull("depth").alias("depth"),
        F.col("cycle").isNotNull().alias("cyclic"),
    )


def _advance_pointers(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Advance each ``target`` until it has ``ended`` or cycles. ``least`` is the smallest node visited."""

    def count_active_targets(paths: DataFrame) -> int:
        return paths.where(~F.col("ended")).select(*keys, "target").distinct().count()

    initial_cols = {
        "depth": F.lit(1).cast("long"),
        "least": F.col("target"),
        "ended": F.lit(False),
    }
    paths = materialize(links.withColumns(initial_cols))
    while True:
        next_hops = paths.select(
            *keys,
            F.col("node").alias("target"),
            *(F.col(c).alias(f"{c}2") for c in ["target", *initial_cols]),
        )
        updated = lookup(paths.where(~F.col("ended")), next_hops, [*keys, "target"])
        ended = F.coalesce("ended2", F.lit(True))
        updated = updated.select(
            *keys,
            "node",
            F.coalesce("target2", "target").alias("target"),
            (F.col("depth") + F.zeroifnull("depth2")).alias("depth"),
            F.least("least", "least2").alias("least"),
            ended.alias("ended"),
            (ended | (F.col("least2") < F.col("least"))).alias("changed"),
        )
        updated = updated.unionByName(paths.where("ended"), allowMissingColumns=True)
        updated, metrics = measured(
            updated, materialize, n_changed=F.count_if("changed")
        )
        # Once the set of targets stops shrinking, it contains exactly the nodes on cycles.
        if not metrics["n_changed"] and count_active_targets(
            updated
        ) == count_active_targets(paths):
            return paths
        paths = updated.drop("changed")
