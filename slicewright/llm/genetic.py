"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 4


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    large = sizes[2 * sizes > capacity]
    small = np.sort(sizes[2 * sizes <= capacity])
    residuals = np.sort(capacity - large)
    # Small items of a given size or larger only fit in bins with at least that much residual capacity.
    usable_capacity = np.append(np.cumsum(residuals[::-1])[::-1], 0)[
        np.searchsorted(residuals, small)
    ]
    overflow = (np.cumsum(small[::-1])[::-1] - usable_capacity).max(initial=0)
    return len(large) + -(-int(overflow) // capacity)


class Island:
    """Evolves a population of packings for items with the given ``sizes``."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by bin count. Ties favor uneven loads, which are closer to freeing a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by completing different partial packings with best fit.

        The first starts empty, so the final result is never worse than best-fit decreasing. The second
        spreads the most common size across the bins, and the rest start from exactly filled bins.
        """
        is_most_common = self.sizes == np.bincount(self.sizes).argmax()
        bin_ids = np.cumsum(is_most_common) - 1
        spread = np.where(
            is_most_common & (bin_ids < lower_bound(self.sizes, self.capacity)),
            bin_ids,
            _UNPLACED,
        )
        exact_fills = [
            self._exact_fills(10_000 // 100 ** (i % 3)) for i in range(count - 2)
        ]
        return [
            self._best_fit(initial)
            for initial in [np.full_like(bin_ids, _UNPLACED), spread, *exact_fills][
                :count
            ]
        ]

    def evolve(self, packings: list[np.ndarray], n_children: int) -> list[np.ndarray]:
        """Run steady-state evolution: each child replaces the worst packing if its cost is lower and unique.

        Stops early once a packing is provably optimal. Returns the population, best first.
        """
        population = {self.cost(packing): packing for packing in packings}
        min_bins = lower_bound(self.sizes, self.capacity)
        for _ in range(n_children):
            costs = sorted(population)
            if costs[0][0] == min_bins:
                break
            first, second, donor = self.random.integers(len(costs), size=3)
            child = self.crossover(
                population[costs[min(first, second)]], population[costs[donor]]
            )
            population.setdefault(self.cost(child), child)
            if len(population) > len(packings):
                del population[max(population)]
        return [population[cost] for cost in sorted(population)]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole bins from ``donor`` into ``recipient`` and repair the resulting packing.

        Selection favors well-filled bins whose items are in underfilled bins of ``recipient``. Recipient
        bins that share items with them are removed, along with a few of the emptiest bins as a mutation.
        Items left unassigned are reinserted by best fit.
        """
        residuals = self.capacity - self.loads(recipient)
        donor_loads = self.loads(donor)
        waste_scores = np.bincount(donor, residuals[recipient]) + 1
        injected = self._draw(
            waste_scores * (donor_loads / self.capacity) ** 16, _MAX_INJECTED_BINS
        )[donor]
        removed = self._draw(residuals**2 + 1e-3, _MAX_REMOVED_BINS)
        removed[recipient[injected]] = True
        child = np.where(removed[recipient], _UNPLACED, recipient)
        child[injected] = len(residuals) + donor[injected]
        return self._best_fit(child)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of 1 to ``max_bins`` bins, chosen by weighted sampling without replacement."""
        count = self.random.integers(1, min(max_bins, len(weights)) + 1)
        keys = weights / self.random.exponential(size=len(weights))
        return keys >= np.partition(keys, -count)[-count]

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing: largest first, each to the tightest bin that fits."""
        loads = self.loads(packing)
        items = np.flatnonzero(packing == _UNPLACED)
        items = items[np.argsort(-self.sizes[items], kind="stable")]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Pack residual capacity and bin id into one integer, so the list sorts by residual capacity.
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        n_bins, assignments = len(loads), []
        for size_key in (self.sizes[items].astype(np.int64) << 32).tolist():
            index = bisect_left(bin_keys, size_key)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index)
            else:
                bin_key = self.capacity << 32 | n_bins
                n_bins = n_bins + 1
            assignments.append(bin_key & 0xFFFFFFFF)
            if (bin_key - size_key) >> 32:
                insort(bin_keys, bin_key - size_key)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _exact_fills(self, zero_size_weight: int) -> np.ndarray:
        """Build a partial packing of exactly full bins, combining each item, largest first, with one or two others.

        Combinations are weighted by the remaining item count of each size, which uses up very common sizes
        early. Omitting the third item is weighted as ``zero_size_weight`` items of size 0.
        """
        packing = np.full(len(self.sizes), _UNPLACED)
        remaining = np.bincount(self.sizes, minlength=self.capacity + 1)
        by_size = np.argsort(self.sizes, kind="stable")
        size_offsets = np.cumsum(remaining) - remaining
        remaining[0], random_draws, n_bins = (
            zero_size_weight,
            self.random.random(len(self.sizes)).tolist(),
            0,
        )
        for size in np.unique(self.sizes)[::-1].tolist():
            residual = self.capacity - size
            smaller = remaining[: residual // 2 + 1]
            larger = remaining[residual::-1][: residual // 2 + 1]
            while remaining[size]:
                remaining[size] -= 1
                weights = smaller * larger
                if residual and not residual % 2:
                    weights[-1] -= smaller[-1]
                weights = weights.cumsum()
                remaining[size] += 1
                if not weights[-1]:
                    break
                sampled_size = int(
                    weights.searchsorted(
                        int(random_draws[n_bins] * weights[-1]), "right"
                    )
                )
                for item_size in filter(
                    None, (size, sampled_size, residual - sampled_size)
                ):
                    remaining[item_size] -= 1
                    packing[by_size[size_offsets[item_size] + remaining[item_size]]] = (
                        n_bins
                    )
                n_bins += 1
        return packing
