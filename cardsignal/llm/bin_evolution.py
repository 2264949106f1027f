"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0.
The genes are whole bins, so a well-filled bin survives crossover intact.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

BIN_DTYPE = np.dtype("<i4")
UNASSIGNED = -1

# Maximum number of bins injected per crossover and emptied per mutation.
INJECTED_BINS = 24
BROKEN_BINS = 24


@dataclass
class Island:
    """Evolves packings of items of the given ``lengths``, none longer than ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return at most ``size`` packings, fittest first.

        An empty population is seeded with best-fit decreasing, so the result is never worse than
        that baseline. Evolution stops early once a packing provably uses the fewest bins possible.
        """
        empty_packing = np.full(len(self.lengths), UNASSIGNED, BIN_DTYPE)
        population = self.ranked(packings or [self.best_fit(empty_packing)])
        while len(population) < size and not self.is_optimal(population[0]):
            population = self.ranked(
                [*population, self.best_fit(empty_packing, noise=0.1)]
            )
        for _ in range(generations):
            if self.is_optimal(population[0]):
                break
            # Binary tournament selection: the population is sorted, so the lower index is fitter.
            parents = self.random.integers(len(population), size=(size, 2, 2)).min(
                axis=2
            )
            children = [
                self.child(population[host], population[donor])
                for host, donor in parents
            ]
            population = self.ranked(children + population)[:size]
        return population[:size]

    def child(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover to two packings and mutate the result.

        Some of the donor's fullest bins are injected intact. Host bins that contain the same items
        are removed, a few underfilled bins are emptied, and displaced items are placed by best fit.
        """
        host_loads = self.loads(host)
        donor_loads = self.loads(donor)
        # A full donor bin is worth more if its items are in underfilled host bins.
        gain = np.bincount(donor, self.capacity - host_loads[host]) + 1
        fullest = np.lexsort((gain * self.random.random(len(gain)), donor_loads))[
            -INJECTED_BINS:
        ]
        is_injected = np.isin(donor, fullest[-(1 + len(donor_loads) // 2) :])

        slack = (self.capacity - host_loads + 0.5) * self.random.random(len(host_loads))
        emptied_bins = np.argsort(slack)[-self.random.integers(1, BROKEN_BINS + 1) :]
        packing = np.where(
            np.isin(host, [*host[is_injected], *emptied_bins]), UNASSIGNED, host
        )
        packing[is_injected] = donor[is_injected] + len(host_loads)
        return self.best_fit(packing, noise=self.random.random() * 0.3)

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Put each unassigned item, longest first, into the fullest bin that can hold it.

        ``noise`` randomizes the order among items of similar length.
        """
        packing = partial_packing.astype(BIN_DTYPE)
        assigned = packing != UNASSIGNED
        packing[assigned] = (np.cumsum(np.bincount(packing[assigned]) > 0) - 1)[
            packing[assigned]
        ]
        slack = self.capacity - np.bincount(
            packing[assigned], self.lengths[assigned]
        ).astype(np.int64)
        num_bins = len(slack)
        open_bin_ids = np.flatnonzero(slack)
        open_bins = sorted(
            zip(slack[open_bin_ids].tolist(), open_bin_ids.tolist(), strict=True)
        )

        items = np.flatnonzero(~assigned)
        weights = self.lengths[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-weights, kind="stable")]
        assignments = []
        for length in self.lengths[items].tolist():
            best_idx = bisect_left(open_bins, (length, 0))
            if best_idx < len(open_bins):
                free_space, bin_id = open_bins.pop(best_idx)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return packing

    def ranked(self, packings: list[np.ndarray]) -> list[np.ndarray]:
        """Sort by fewest bins, then by most uneven loads, which are closest to freeing a bin."""

        def cost(packing: np.ndarray) -> tuple[int, float]:
            loads = self.loads(packing)
            return len(loads), -np.square(loads).sum()

        return sorted(packings, key=cost)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing, self.lengths)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check the bin count against lower bounds from total length and items over half a bin."""
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )
