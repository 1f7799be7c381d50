"""Exact near-duplicate detection for embeddings, using a subspace pigeonhole join.

Identical vectors are deduplicated into one point. In each block of ``Subspaces``, a point is assigned to
one k-d tree cell (its home cell) and probes the cells within the block's distance budget. A cell's build
side (``host``) is joined to its probe side in tiles of bounded size, however large the cell is.

1. Points are shuffled in *packs* of ids and two-byte quantized coordinates. Each tile runs a range join
   on these and emits the points that still have a candidate match.
2. Only those points fetch their full vectors, once per tile rather than per pair. The tile verifies the
   candidates in double precision and returns link counts and a spanning forest, never the pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.llm.arrays import to_binary_array, run_start_mask, flatten_bytes
from slicewright.llm.groups import with_canonical_id
from slicewright.llm.subspaces import (
    KDTree,
    QuantizedPoints,
    Points,
    Subspaces,
    join_tile,
    find_candidate_mask,
    normalize_rows,
)
from slicewright.llm.tasks import map_batches, map_column, get_partition_count
from slicewright.operators.batches import Batches, limit_batch_size
from slicewright.operators.components import label_connected_components
from slicewright.operators.lookup import SizedTable, lookup, estimate_row_bytes
from slicewright.scratch import materialize, measured

# Total vector components in the sample used to fit the trees. This only affects cell balance.
_SAMPLE_VALUES = 4 << 20
_MAX_DEPTH = 12
# Limits the size of the rotation matrix, which is sent to every task.
_MAX_DIMS = 2048
_BUILD_SIDE_VALUES = 1 << 19
_PROBE_TO_BUILD_RATIO = 4
# Packs are hash-partitioned across tiles, so each tile needs many to stay balanced.
_PACKS_PER_TILE = 16
_BATCH_VALUES = 1 << 20
_CELL_KEY = ["size", "block", "cell"]
_TILE_KEY = [*_CELL_KEY, "row", "column"]
_PACK_METADATA_SCHEMA = (
    "size long, block long, cell long, at_home boolean, n_points long"
)
_CANDIDATE_SCHEMA = (
    ", ".join(f"{name} long" for name in _TILE_KEY)
    + ", node long, at_home boolean, host boolean"
)


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    block_dims: int = 8,
    tile_hosts: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity is at least ``threshold``, and every such pair is found.
    ``component_id`` is the minimum id in the connected component, and rows with that id are kept. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. Duplicate rows are linked to each other, and null ids sort last.

    Blocks are sized for the median vector length. Other vectors are truncated or padded to that length for the
    range join, which never increases a pairwise distance, and are only compared to vectors of their own length.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    median = F.percentile(F.nullif(F.array_size("embedding"), F.lit(0)), 0.5)
    n_dims = min(int(vectors.agg(median).first()[0] or 1), _MAX_DIMS)
    space = Subspaces(n_dims, threshold, block_dims, seed)
    df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "embedding", "embedding AS placed"
    )
    df = materialize(
        map_column(
            df,
            "placed",
            partial(_quantize_embeddings, space),
            "digest binary, grid binary",
            1 << 19,
        )
    )
    points, metrics = measured(
        df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
            *(F.first(name).alias(name) for name in ("embedding", "grid")),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        materialize,
        n_points=F.count("*"),
    )
    tiles, n_tasks = _assign_tiles(
        points,
        metrics["n_points"],
        space,
        tile_hosts or max(_BUILD_SIDE_VALUES // n_dims, 1),
    )
    candidates = (
        tiles.repartition(n_tasks, *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .applyInArrow(lambda t: _find_tile_candidates(space, t), _CANDIDATE_SCHEMA)
    )
    candidate_vectors = candidates.join(
        points.select("node", "copies", "embedding", "grid").hint("merge"), "node"
    )
    candidate_vectors = candidate_vectors.repartition(n_tasks, *_TILE_KEY).groupBy(
        _TILE_KEY
    )
    forest = materialize(
        candidate_vectors.applyInArrow(
            lambda t: _verify_candidates(space, t), "node long, root long, n_links long"
        )
    )

    labels = label_connected_components(forest.selectExpr("node AS a", "root AS b"))
    link_counts = forest.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = with_canonical_id(
        points.select("node", "first", "digest", "copies"), labels
    ).join(link_counts, "node", "left")
    results = results.select(
        "digest",
        "keeper",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    component = F.coalesce("keeper", "vec_id")
    return lookup(
        df.select("vec_id", "digest"), results.where(F.col("n_links") > 0), ["digest"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_tiles(
    points: DataFrame, n_points: int, space: Subspaces, tile_hosts: int
) -> tuple[DataFrame, int]:
    """Return one row per pack, tile (``_TILE_KEY``) and join side (``host``), and the task count for the tiles."""
    sample = (
        points.select("digest", "grid")
        .orderBy("digest")
        .limit(_SAMPLE_VALUES // space.n_dims + 1)
        .toArrow()
    )
    sample = _decode_grid_rows(sample["grid"], space)
    depth = min(math.ceil(math.log2(max(1.25 * n_points / tile_hosts, 1))), _MAX_DEPTH)
    trees = [KDTree.fit(sample[:, block], depth) for block in space.blocks]

    def build_packs(batches: Batches) -> Batches:
        for batch in limit_batch_size(
            batches, "grid", max(space.n_dims << 19 >> depth, 1)
        ):
            for block_id, tree in enumerate(trees):
                yield from _pack_points(space, block_id, tree, tile_hosts, batch)

    def build_pack_metadata(batches: Batches) -> Batches:
        return (packs.drop_columns(["nodes", "grid"]) for packs in build_packs(batches))

    coordinates = points.select(
        "node", "grid", F.size("embedding").cast("long").alias("size")
    )
    build_capacity = F.ceil(
        tile_hosts * space.n_dims / F.greatest("size", F.lit(space.n_dims))
    )
    cells = map_batches(
        coordinates, build_pack_metadata, _PACK_METADATA_SCHEMA
    ).groupBy(_CELL_KEY)
    cells = cells.agg(
        F.ceil(
            F.sum(F.when(F.col("at_home"), F.col("n_points"))) / build_capacity
        ).alias("n_columns"),
        F.ceil(F.sum("n_points") / (build_capacity * _PROBE_TO_BUILD_RATIO)).alias(
            "n_rows"
        ),
    )
    cells, metrics = measured(
        cells.where(F.col("n_columns") > 0),
        n_tiles=F.sum(F.col("n_rows") * F.col("n_columns")),
        n_bytes=F.sum(estimate_row_bytes(cells)),
    )
    packs = map_batches(
        coordinates, build_packs, f"{_PACK_METADATA_SCHEMA}, nodes binary, grid binary"
    )
    packs = lookup(
        packs, SizedTable(cells, metrics["n_bytes"] or 0), _CELL_KEY, "inner"
    )

    def list_tiles(
        is_build_side: bool, hashed_axis: str, replicated_axis: str
    ) -> Column:
        def make_tile(index: Column) -> Column:
            position = {
                hashed_axis: F.pmod(F.col("luck"), F.col(f"n_{hashed_axis}s")),
                replicated_axis: index,
            }
            return F.struct(
                position["row"].alias("row"),
                position["column"].alias("column"),
                F.lit(is_build_side).alias("host"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1), make_tile
        )

    probe_tiles = list_tiles(False, "row", "column")
    assignments = F.when(
        F.col("at_home"), F.concat(list_tiles(True, "column", "row"), probe_tiles)
    ).otherwise(probe_tiles)
    tiles = packs.withColumn("luck", F.xxhash64("nodes")).select(
        "*", F.inline(assignments)
    )
    return tiles.drop("luck", "n_rows", "n_columns"), get_partition_count(
        points.sparkSession, metrics["n_tiles"] or 0, 4
    )


def _pack_points(
    space: Subspaces,
    block_id: int,
    tree: KDTree,
    tile_hosts: int,
    points: pa.RecordBatch,
) -> Batches:
    """Pack ``points`` for each cell they probe in block ``block_id``, grouped by vector length, cell and ``at_home``."""
    grid = _decode_grid_rows(points["grid"], space)
    nodes = points["node"].to_numpy()
    sizes = points["size"].to_numpy()
    capacities = np.maximum(
        tile_hosts * space.n_dims // np.maximum(sizes, space.n_dims) // _PACKS_PER_TILE,
        1,
    )
    point_indices, cells, is_home_cell = tree.visits(
        grid[:, space.blocks[block_id]], space.budgets[block_id]
    )
    group_keys = sizes[point_indices] << _MAX_DEPTH + 2 | cells << 1 | is_home_cell
    order = np.argsort(group_keys, kind="stable")
    batch_size = _BATCH_VALUES // space.n_dims
    for probes in (
        order[start : start + batch_size] for start in range(0, len(order), batch_size)
    ):
        batch_points = point_indices[probes]
        starts = np.flatnonzero(
            run_start_mask(group_keys[probes])
            | (np.arange(len(batch_points)) % capacities[batch_points] == 0)
        )
        offsets = np.append(starts, len(batch_points))
        columns = {
            "size": sizes[batch_points[starts]],
            "block": np.full(len(starts), block_id),
            "cell": cells[probes[starts]],
            "at_home": is_home_cell[probes[starts]],
            "n_points": np.diff(offsets),
            "nodes": to_binary_array(nodes[batch_points], offsets),
            "grid": to_binary_array(grid[batch_points].ravel(), offsets * space.n_dims),
        }
        yield pa.record_batch(columns)


def _find_tile_candidates(space: Subspaces, tile: pa.Table) -> pa.Table:
    """Return ``_CANDIDATE_SCHEMA`` rows for the points in a tile whose full vectors are needed."""
    block_id = tile["block"][0].as_py()
    build_side, probe_side = (
        _unpack_quantized_points(side, space, block_id)
        for side in _split_join_sides(tile)
    )
    candidates = np.flatnonzero(
        find_candidate_mask(space, block_id, build_side, probe_side)
    )
    columns = {
        **{name: pa.repeat(tile[name][0], len(candidates)) for name in _TILE_KEY},
        "node": np.append(build_side.nodes, probe_side.nodes)[candidates],
        "at_home": np.append(build_side.at_home, probe_side.at_home)[candidates],
        "host": candidates < len(build_side.nodes),
    }
    return pa.table(columns)


def _verify_candidates(space: Subspaces, tile: pa.Table) -> pa.Table:
    """Return a spanning forest ``root`` and ``n_links`` for each linked ``node`` in a tile."""
    block_id = tile["block"][0].as_py()
    size = tile["size"][0].as_py()
    build_side, probe_side = (
        _load_points(side, space, block_id, size) for side in _split_join_sides(tile)
    )
    n_links, roots = join_tile(space, block_id, build_side, probe_side)
    nodes = np.append(build_side.nodes, probe_side.nodes)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _split_join_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["host"]), tile.filter(pc.invert(tile["host"]))


def _to_matrix(embeddings: pa.Array, size: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, with nulls as NaN."""
    return embeddings.flatten().cast(pa.float64()).to_numpy(False).reshape(-1, size)


def _decode_grid_rows(
    column: pa.Array | pa.ChunkedArray, space: Subspaces
) -> np.ndarray:
    return flatten_bytes(column)[0].view(np.int16).reshape(-1, space.n_dims)


def _quantize_embeddings(space: Subspaces, embeddings: pa.Array) -> dict:
    sizes = embeddings.value_lengths().fill_null(0).to_numpy()
    resized = np.zeros((len(sizes), space.n_dims))
    digests = np.full(len(sizes), None)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = _to_matrix(embeddings.take(rows), size)
        unit_vectors = normalize_rows(matrix)
        resized[rows, :size] = unit_vectors[:, : space.n_dims]
        for i in np.flatnonzero(unit_vectors.any(axis=1)):
            digests[rows[i]] = xxhash.xxh3_128_digest(matrix[i])
    return {
        "digest": digests,
        "grid": to_binary_array(
            space.grid(resized).ravel(), np.arange(len(sizes) + 1) * space.n_dims
        ),
    }


def _unpack_quantized_points(
    packs: pa.Table, space: Subspaces, block_id: int
) -> QuantizedPoints:
    """Unpack the points on one join side of a tile, sorted by the first axis of block ``block_id``."""
    nodes = flatten_bytes(packs["nodes"])[0].view(np.int64)
    grid = _decode_grid_rows(packs["grid"], space)
    is_home_cell = np.repeat(packs["at_home"].to_numpy(), packs["n_points"].to_numpy())
    order = np.argsort(grid[:, space.blocks[block_id].start], kind="stable")
    return QuantizedPoints(nodes[order], is_home_cell[order], grid[order])


def _load_points(table: pa.Table, space: Subspaces, block_id: int, size: int) -> Points:
    """Load the points on one join side of a tile, sorted by the first axis of block ``block_id``."""
    table = table.take(
        np.argsort(
            _decode_grid_rows(table["grid"], space)[:, space.blocks[block_id].start],
            kind="stable",
        )
    )
    matrix = _to_matrix(table["embedding"].combine_chunks(), size)
    nodes, copies, is_home_cell = (
        table[name].to_numpy() for name in ("node", "copies", "at_home")
    )
    return Points(
        nodes,
        copies,
        is_home_cell,
        _decode_grid_rows(table["grid"], space),
        normalize_rows(matrix),
    )
