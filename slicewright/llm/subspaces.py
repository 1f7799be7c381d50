"""Geometric primitives for the subspace pigeonhole similarity join.

Unit vectors are randomly rotated, quantized to an integer grid and split into low-dimensional blocks.
If two vectors are close, their squared distance in at least one block is within that block's share
of the total distance budget. The budget allows for quantization error, and integer distances are
exact in single precision, so every task agrees on the blocks in which a pair is a candidate.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from slicewright.operators.components import union_components

# At this scale, every partial sum of a squared distance stays below 2 ** 24 and is exact in float32.
_GRID_SCALE = 1500
_STRIP_ROWS = 64
_PENDING_LINKS = 1 << 17
# If at least 1 in N pairs is a candidate, as in a dense cluster, a full matrix product is cheaper than gathering them.
_DENSE_RATIO = 8
_DENSE_GRID_RATIO = 32


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero and non-finite rows become zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    scaled = np.where(is_valid, matrix, 0) / np.where(is_valid, max_abs, 1)
    return scaled / np.where(is_valid, np.linalg.norm(scaled, axis=1, keepdims=True), 1)


class Subspaces:
    """Blocks and distance budgets for matching ``n_dims``-dimensional vectors at cosine similarity ``threshold``."""

    def __init__(self, n_dims: int, threshold: float, block_dims: int, seed: int):
        self.n_dims, self.threshold = n_dims, threshold
        self._rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_dims, n_dims))
        ).Q
        self.blocks = [
            slice(start, min(start + block_dims, n_dims))
            for start in range(0, n_dims, block_dims)
        ]
        radius = _GRID_SCALE * math.sqrt(2 - 2 * threshold) + math.sqrt(n_dims) + 1
        self.budgets = [
            math.ceil(radius**2 * (block.stop - block.start) / n_dims)
            for block in self.blocks
        ]

    def grid(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.rint(unit_vectors @ self._rotation * _GRID_SCALE).astype(np.int16)

    def probes(self, grid: np.ndarray, block_id: int) -> np.ndarray:
        """Return rows whose product with ``targets`` is the block's budget minus the squared distance."""
        coords = grid[:, self.blocks[block_id]].astype(np.float32)
        slack = self.budgets[block_id] - (coords * coords).sum(axis=1)
        return np.column_stack(
            [2 * coords, slack, np.full(len(coords), -1, np.float32)]
        )

    def targets(self, grid: np.ndarray, block_id: int) -> np.ndarray:
        coords = grid[:, self.blocks[block_id]].astype(np.float32)
        return np.vstack(
            [coords.T, np.ones(len(coords), np.float32), (coords * coords).sum(axis=1)]
        )


class KDTree(NamedTuple):
    """A k-d tree over one block, stored in heap layout: node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        axes = np.zeros(1 << depth, int)
        splits = np.zeros(1 << depth)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                splits[node] = np.floor(np.median(points[:, axes[node]])) + 0.5
            is_above = points[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(axes, splits)

    def visits(
        self, points: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, cell, is_primary) arrays for each point's primary cell and higher-numbered cells in range."""
        point = np.arange(len(points))
        node = np.ones(len(points), int)
        sq_dists = np.zeros(points.shape, np.float32)
        while len(node) and node[0] < len(self.axes):
            axis = self.axes[node]
            signed_dist = points[point, axis] - self.cuts[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(point)), axis] = (
                np.ceil(np.abs(signed_dist)) ** 2
            )
            in_range = far_sq_dists.sum(axis=1) <= budget
            near_child = 2 * node + (signed_dist > 0)
            point = np.append(point, point[in_range])
            node = np.append(near_child, near_child[in_range] ^ 1)
            sq_dists = np.vstack([sq_dists, far_sq_dists[in_range]])
        primary_cell = node[point]
        return (
            point[node >= primary_cell],
            node[node >= primary_cell],
            (node == primary_cell)[node >= primary_cell],
        )


class QuantizedPoints(NamedTuple):
    """Distinct vectors of the same dimension, represented only by their quantized coordinates."""

    nodes: np.ndarray
    at_home: np.ndarray
    grid: np.ndarray


class Points(NamedTuple):
    """Distinct vectors of the same dimension, with the number of rows each represents."""

    nodes: np.ndarray
    copies: np.ndarray
    at_home: np.ndarray
    grid: np.ndarray
    units: np.ndarray


def find_candidate_mask(
    space: Subspaces, block_id: int, build: QuantizedPoints, probe: QuantizedPoints
) -> np.ndarray:
    """Flag the points (build side, then probe side) with a candidate in this block that needs an exact cosine check.

    Quantized coordinates are enough to prune pairs that exceed the total budget or belong to an earlier
    block, so ``join_tile`` finds the same matches among the remaining points.
    """
    build_mask, probe_mask = (
        np.zeros(len(side.nodes), bool) for side in (build, probe)
    )
    build_grid = build.grid.astype(np.float32)
    probe_grid = probe.grid.astype(np.float32)
    budget = sum(space.budgets)
    sq_norms = np.vecdot(build_grid, build_grid)
    slack = budget - np.vecdot(probe_grid, probe_grid)
    targets = [space.targets(build.grid, prev_block) for prev_block in range(block_id)]
    for rows, build_slice, is_close in _range_join_strips(
        space, block_id, build.grid, probe.grid
    ):
        if np.count_nonzero(is_close) * _DENSE_GRID_RATIO >= is_close.size:
            columns = build_slice
            candidates = is_close & (
                2 * probe_grid[rows] @ build_grid[build_slice].T + slack[rows, None]
                >= sq_norms[build_slice]
            )
        else:
            row, column = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            probe_idx = rows[row]
            build_idx = build_slice.start + column
            in_range = (
                2 * np.vecdot(probe_grid[probe_idx], build_grid[build_idx])
                + slack[probe_idx]
                >= sq_norms[build_idx]
            )
            columns, column = np.unique(build_idx[in_range], return_inverse=True)
            candidates = np.zeros((len(rows), len(columns)), bool)
            candidates[row[in_range], column] = True
        candidates &= ~probe.at_home[rows, None] | (
            probe.nodes[rows, None] < build.nodes[columns]
        )
        for prev_block in range(block_id):
            if not candidates.any():
                break
            candidates &= (
                space.probes(probe.grid[rows], prev_block)
                @ targets[prev_block][:, columns]
                < 0
            )
        probe_mask[rows] = candidates.any(axis=1)
        build_mask[columns] |= candidates.any(axis=0)
    return np.append(build_mask, probe_mask)


def join_tile(
    space: Subspaces, block_id: int, build: Points, probe: Points
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's matching row count and connected component root (build side, then probe side).

    Edges are counted and merged incrementally, so a dense cluster's full edge list is never materialized.
    """
    n_build = len(build.nodes)
    n_matches = np.zeros(n_build + len(probe.nodes), np.int64)
    roots = np.arange(n_build + len(probe.nodes))
    pending_edges, n_pending = [], 0
    for rows, columns, matches in _find_similar_pairs(space, block_id, build, probe):
        n_matches[n_build + rows] += matches @ build.copies[columns]
        n_matches[columns] += probe.copies[rows] @ matches
        row, column = np.nonzero(
            matches & (roots[n_build + rows, None] != roots[columns])
        )
        pending_edges.append([n_build + rows[row], columns[column]])
        n_pending += len(row)
        if n_pending > _PENDING_LINKS:
            roots = _merge_components(roots, pending_edges)
            pending_edges = []
            n_pending = 0
    return n_matches, _merge_components(roots, pending_edges)


def _range_join_strips(
    space: Subspaces, block_id: int, build_grid: np.ndarray, probe_grid: np.ndarray
) -> Iterator[tuple]:
    """Range join one block, yielding each batch of probe rows, its build-side slice and a mask of close pairs.

    Both grids must be sorted by the block's first axis.
    """
    axis = space.blocks[block_id].start
    radius = math.sqrt(space.budgets[block_id])
    probes = space.probes(probe_grid, block_id)
    targets = space.targets(build_grid, block_id)
    build_coords = build_grid[:, axis].astype(float)
    for start in range(0, len(probes), _STRIP_ROWS):
        rows = np.arange(start, min(start + _STRIP_ROWS, len(probes)))
        build_slice = slice(
            *np.searchsorted(
                build_coords,
                probe_grid[rows[[0, -1]], axis] + [-radius - 1, radius + 1],
            )
        )
        yield rows, build_slice, probes[rows] @ targets[:, build_slice] >= 0


def _find_similar_pairs(
    space: Subspaces, block_id: int, build: Points, probe: Points
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a block's candidate pairs whose exact cosine similarity meets the threshold, one probe batch at a time.

    Each pair is assigned to the first block in which it is close, so there are no duplicates across blocks.
    """
    for rows, build_slice, is_close in _range_join_strips(
        space, block_id, build.grid, probe.grid
    ):
        offset = build_slice.start
        columns = np.flatnonzero(is_close.any(axis=0))
        matches = (
            _compute_cosines(
                probe.units[rows], build.units, offset + columns, is_close[:, columns]
            )
            >= space.threshold
        )
        has_match = matches.any(axis=0)
        if not has_match.any():
            continue
        matches = matches[:, has_match]
        columns = offset + columns[has_match]
        matches &= ~probe.at_home[rows, None] | (
            probe.nodes[rows, None] < build.nodes[columns]
        )
        for prev_block in range(block_id if matches.any() else 0):
            matches &= (
                space.probes(probe.grid[rows], prev_block)
                @ space.targets(build.grid[columns], prev_block)
                < 0
            )
        yield rows, columns, matches


def _compute_cosines(
    probe_vectors: np.ndarray,
    build_vectors: np.ndarray,
    columns: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return cosine similarities between ``probe_vectors`` and ``build_vectors[columns]``, with 0 for non-candidates."""
    if np.count_nonzero(candidates) * _DENSE_RATIO >= candidates.size:
        return np.matmul(probe_vectors, build_vectors[columns].T) * candidates
    cosines = np.zeros(candidates.shape)
    flat_indices = np.flatnonzero(candidates)
    row, column = np.divmod(flat_indices, len(columns))
    cosines.put(
        flat_indices, np.vecdot(probe_vectors[row], build_vectors[columns[column]])
    )
    return cosines


def _merge_components(roots: np.ndarray, edges: list) -> np.ndarray:
    return union_components(roots, *np.hstack([np.zeros((2, 0), int), *edges]))
