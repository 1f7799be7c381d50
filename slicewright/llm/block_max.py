"""Exact nearest-neighbour search on sparse unit vectors using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple, Self

import numpy as np

from slicewright.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_QUERY_BATCH_SIZE = 1024
# Cosines are quantized to multiples of _STEP and packed above the row index, so rounding error doesn't break ties.
_STEP, _ROW_BITS = 2.0**-30, 32


class SparseVectors(NamedTuple):
    """Sparse vectors with positive weights, in compressed sparse row (CSR) layout."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseVectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return SparseVectors(
            self.terms[indices],
            self.weights[indices],
            np.searchsorted(indices, self.offsets),
        )


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each block's maximum weight.

    The maxima give an upper bound on a query's score in a block. Blocks are scored in descending bound order
    until the bound falls below the k-th best score. Pruning works best when similar rows are adjacent. The
    ``n_long`` longest posting lists are stored densely, so scoring them takes one matrix product per block.
    """

    def __init__(
        self,
        rows: SparseVectors,
        n_terms: int,
        block_rows: int = 256,
        n_long: int = 768,
    ):
        self._block_rows = block_rows
        n_blocks = max(-(-rows.n_rows // block_rows), 1)
        self._n_long = min(n_long, n_terms)
        # Renumber terms by descending posting list length.
        self._numbers = np.argsort(
            np.argsort(-np.bincount(rows.terms, minlength=n_terms), kind="stable")
        )
        (blocks, slots), terms = (
            np.divmod(parent_indices(rows.offsets), block_rows),
            self._numbers[rows.terms],
        )
        self._maxima = np.zeros((n_blocks, n_terms), np.float32)
        np.maximum.at(
            self._maxima,
            (blocks, terms),
            np.nextafter(rows.weights.astype(np.float32), np.float32(2)),
        )

        is_dense = terms < self._n_long
        self._long = np.zeros((n_blocks, self._n_long, block_rows))
        self._long[blocks[is_dense], terms[is_dense], slots[is_dense]] = rows.weights[
            is_dense
        ]
        block_term_keys = (blocks * n_terms + terms)[~is_dense]
        order = np.argsort(block_term_keys, kind="stable")
        self._slots = slots[~is_dense][order].astype(np.int32)
        self._weights = rows.weights[~is_dense][order]
        self._starts = lengths_to_offsets(
            np.bincount(block_term_keys, minlength=n_blocks * n_terms)
        ).astype(np.int32)
        self.blocks_scored = 0

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their cosine similarities per query, breaking ties by lowest row index.

        If fewer than ``k`` rows share a term with the query, the result is padded with row -1 and similarity 0.
        """
        queries = queries._replace(terms=self._numbers[queries.terms])
        batches = np.array_split(
            np.arange(queries.n_rows), queries.n_rows // _QUERY_BATCH_SIZE + 1
        )
        top_keys = np.vstack(
            [self._search(queries.take(batch), k) for batch in batches]
        )
        neg_scores, rows = np.divmod(top_keys, 1 << _ROW_BITS)
        return np.where(neg_scores < 0, rows, -1), -neg_scores * _STEP

    def _search(self, queries: SparseVectors, k: int) -> np.ndarray:
        """Return the ``k`` smallest keys per query. A key packs the negated quantized cosine above the row index."""
        is_dense = queries.terms < self._n_long
        query_ids = np.arange(queries.n_rows)
        dense = np.zeros((queries.n_rows, self._n_long))
        sparse = queries.where(~is_dense)
        dense[parent_indices(queries.offsets)[is_dense], queries.terms[is_dense]] = (
            queries.weights[is_dense]
        )
        upper_bounds = self._maxima[:, : self._n_long] @ dense.T
        sparse_query_ids = parent_indices(sparse.offsets)
        for bound, maxima in zip(upper_bounds, self._maxima):
            bound += np.bincount(
                sparse_query_ids, sparse.weights * maxima[sparse.terms], queries.n_rows
            )

        top_keys = np.zeros((queries.n_rows, k), np.int64)
        for blocks in np.argsort(-upper_bounds, axis=0):
            bound = upper_bounds[blocks, query_ids]
            may_improve = (bound > 0) & (
                bound / _STEP + 1 >= -(top_keys[:, -1] >> _ROW_BITS)
            )
            for block in np.unique(blocks[may_improve]):
                active_ids = np.flatnonzero(may_improve & (blocks == block))
                cosines = dense[active_ids] @ self._long[block] + self._short_products(
                    sparse.take(active_ids), block
                )
                keys = np.rint(cosines / -_STEP).astype(np.int64) << _ROW_BITS
                keys += block * self._block_rows + np.arange(self._block_rows)
                top_keys[active_ids] = np.sort(np.hstack([top_keys[active_ids], keys]))[
                    :, :k
                ]
                self.blocks_scored += len(active_ids)
        return top_keys

    def _short_products(self, queries: SparseVectors, block: int) -> np.ndarray:
        """Compute the short posting lists' contribution to each query's dot product with each row of a block."""
        starts = self._starts[block * len(self._numbers) :]
        queries = queries.where(self._maxima[block][queries.terms] > 0)
        lengths = starts[queries.terms + 1] - starts[queries.terms]
        postings = concat_ranges(starts[queries.terms], lengths)
        flat_indices = (
            np.repeat(parent_indices(queries.offsets) * self._block_rows, lengths)
            + self._slots[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return np.bincount(
            flat_indices, products, queries.n_rows * self._block_rows
        ).reshape(queries.n_rows, -1)
