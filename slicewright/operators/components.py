"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewright.operators.batches import Batches
from slicewright.operators.lookup import lookup, materialize_with_size
from slicewright.scratch import materialize, measured
from slicewright.session import segment_rows


def label_connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``node, label`` rows for edges ``a, b``, labelling each component with one of its nodes.

    Each node is merged into the neighbour with the smallest hash, which shrinks the graph by a
    constant factor regardless of chain length. This repeats until the graph fits in one task.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    edges, metrics = measured(edges, materialize, n_edges=F.count("*"))
    if metrics["n_edges"] <= segment_rows(edges.sparkSession):
        return edges.coalesce(1).mapInArrow(
            _label_in_memory, edges.toDF("node", "label").schema
        )

    endpoints = F.array("a", "b")
    neighbours = edges.select("*", F.explode(endpoints).alias("node")).withColumn(
        "to", F.explode(endpoints)
    )
    priority = F.struct(F.xxhash64("to", F.lit(seed)), "to")
    merges = materialize_with_size(
        neighbours.groupBy("node").agg(F.min(priority)["to"].alias("to")), materialize
    )

    for endpoint in "a", "b":
        edges = lookup(edges, merges.named(endpoint, f"to_{endpoint}"), [endpoint])
    labels = label_connected_components(
        edges.select("to_a", "to_b").toDF("a", "b"), seed + 1
    )
    labelled = lookup(merges.rows, labels.toDF("to", "label"), ["to"])
    return labelled.select("node", F.coalesce("label", "to").alias("label"))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` and return each node's smallest connected index. Mutates ``roots``."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_in_memory(batches: Batches) -> Batches:
    batches = list(filter(len, batches))
    if not batches:
        return
    endpoints = pa.concat_arrays(pa.concat_batches(batches).columns).dictionary_encode()
    roots = union_components(
        np.arange(len(endpoints.dictionary)),
        *endpoints.indices.to_numpy().reshape(2, -1),
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "label": endpoints.dictionary.take(roots)}
    )
