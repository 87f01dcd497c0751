"""A single island of an island-model grouping genetic algorithm for bin packing.

Genes represent whole bins rather than items (Falkenauer, "A hybrid grouping genetic algorithm for bin
packing", 1996). A packing is an array that maps each item to its bin id. Bin ids are contiguous from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from itertools import count
from operator import itemgetter

import numpy as np

UNASSIGNED = -1
INJECTED_BINS = 3
DISSOLVED_BINS = 8


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings. Item ``sizes`` must be positive and sorted ascending."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Score a packing by bin count (lower is better). Ties favour free space concentrated in few bins."""
        loads = self.loads(packing)
        return len(loads) - float(np.mean((loads / self.capacity) ** 2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        volume_bound = -(-self.sizes.sum() // self.capacity)
        return packing.max() + 1 == max(
            volume_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place each of the unassigned ``items``, in order, into the fullest bin with enough free space."""
        loads, assigned_bins = self.loads(packing), []
        min_size = int(self.sizes[items].min(initial=self.capacity))
        usable_bins = np.flatnonzero((loads > 0) & (loads + min_size <= self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        new_bin_ids = count(len(loads))
        for size in self.sizes[items].tolist():
            idx = bisect_left(open_bins, (size, 0))
            slack, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self.capacity, next(new_bin_ids))
            )
            assigned_bins.append(bin_id)
            if slack - size >= min_size:
                insort(open_bins, (slack - size, bin_id))
        packing = packing.copy()
        packing[items] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing using best-fit decreasing, with the sort order perturbed by ``noise``."""
        noisy_sizes = self.sizes * self.random.uniform(
            1 - noise, 1 + noise, len(self.sizes)
        )
        return self.best_fit(
            np.full(len(self.sizes), UNASSIGNED), np.argsort(-noisy_sizes)
        )

    def repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with smaller packed items wherever they fit, then best-fit the remainder."""
        packing, slack = packing.copy(), self.capacity - self.loads(packing)
        swappable = np.flatnonzero(np.append(slack, 0)[packing] > 0)
        swappable_sizes = self.sizes[swappable]
        slack = np.append(np.where(slack < self.capacity, slack, 0), 0)
        max_slack = slack.max()
        for item in np.flatnonzero(packing == UNASSIGNED)[::-1]:
            while True:
                size = self.sizes[item]
                window = slice(*swappable_sizes.searchsorted((size - max_slack, size)))
                fits = (
                    size - swappable_sizes[window] <= slack[packing[swappable[window]]]
                )
                if not fits.any():
                    break
                evicted = swappable[window][fits.argmax()]
                slack[packing[evicted]] -= size - self.sizes[evicted]
                packing[item], packing[evicted], item = (
                    packing[evicted],
                    UNASSIGNED,
                    evicted,
                )
        return self.best_fit(packing, np.flatnonzero(packing == UNASSIGNED)[::-1])

    def _draw(self, scores: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample between 1 and ``max_bins`` bins, favouring those with high scores."""
        return np.argsort(scores * self.random.random(len(scores)))[
            -1 - self.random.integers(max_bins) :
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that held their items, and repair.

        The fuller a donor bin is relative to the bins it replaces, the more likely it is to be injected.
        """
        replaced_loads = np.bincount(
            donor, self.loads(receiver)[receiver]
        ) / np.bincount(donor)
        is_injected = np.isin(
            donor, self._draw(self.loads(donor) - replaced_loads + 1, INJECTED_BINS)
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self.repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favouring those with more free space, and repair the packing."""
        slack = self.capacity - self.loads(packing)
        return self.repair(
            np.where(
                np.isin(packing, self._draw(slack, DISSOLVED_BINS)), UNASSIGNED, packing
            )
        )

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the fittest ``population_size`` packings, best first. Stop early at an optimal bin count."""
        by_cost = itemgetter(0)
        ranked = sorted(
            (
                (self.cost(packing), packing)
                for packing in population or [self.founder(0)]
            ),
            key=by_cost,
        )
        for _ in range(generations):
            if self.is_optimal(ranked[0][1]):
                break
            if len(ranked) < population_size:
                child = self.founder(noise=0.2)
            else:
                receiver_idx, donor_idx = sorted(
                    self.random.integers(population_size, size=2)
                )
                child = self.mutate(
                    self.crossover(ranked[receiver_idx][1], ranked[donor_idx][1])
                )
            insort(ranked, (self.cost(child), child), key=by_cost)
            del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]
