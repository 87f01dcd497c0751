"""Weighted MinHash signatures (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).

Each element has a weight-by-rank plane divided into unit cells. A cell's hash determines the number of
darts (random points) in it, their positions and their signature coordinates, so all sets share the same
darts. A dart hits a set if it lies below the element's weight, and the signature stores the minimum rank
of the hits for each coordinate. Two sets match on a coordinate with probability equal to their weighted
Jaccard similarity. A set of total weight ``w`` takes about ``w + k log k`` steps for ``k`` coordinates,
compared with ``w k`` when using one hash function per coordinate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from premium_ledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    splitmix64,
    hash_words,
)

POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


@dataclass(frozen=True)
class WeightedSets:
    """Sparse vectors in COO format. Entry ``i`` is a positive weight for a 64-bit element of set ``owner[i]``."""

    n_sets: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.n_sets)

    def strips(self) -> "WeightedSets":
        """Split each entry into strips of weight at most 1, each with its own element hash."""
        n_strips = np.ceil(self.weight).astype(np.int64)
        entry_idx = lengths_to_run_ids(n_strips)
        level = concat_ranges(0, n_strips)
        weights = np.minimum(self.weight[entry_idx] - level, 1)
        return WeightedSets(
            self.n_sets,
            self.owner[entry_idx],
            splitmix64(self.element[entry_idx], level),
            weights,
        )


def count_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Count the shingles of ``width`` lowercased words in each text. A shorter text yields one shingle."""
    word_hashes, text_idx = hash_words(pc.utf8_lower(texts))
    n_words = np.bincount(text_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - width + 1, 1)
    offsets = lengths_to_offsets(n_shingles + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes

    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = splitmix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    shingles = window_hashes[concat_ranges(offsets[:-1], n_shingles)]
    set_idx = lengths_to_run_ids(n_shingles)
    for text_shingles in np.split(shingles, np.cumsum(n_shingles)[:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (set_idx[1:] != set_idx[:-1])
    starts = np.flatnonzero(is_first)
    return WeightedSets(
        len(texts),
        set_idx[starts],
        shingles[starts],
        np.diff(starts, append=len(shingles)),
    )


def _hashes_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _throw_darts(
    strips: WeightedSets, rank_limits: np.ndarray, min_ranks: np.ndarray
) -> None:
    """Update ``min_ranks`` in place with the darts that hit each set below its rank limit."""
    n_cells = np.ceil(rank_limits).astype(np.int64)[strips.owner]
    strip_idx = lengths_to_run_ids(n_cells)
    cell_ranks = concat_ranges(0, n_cells)
    cell_hashes = splitmix64(strips.element[strip_idx], cell_ranks)
    n_darts = np.searchsorted(POISSON_CDF, _hashes_to_uniform(cell_hashes))
    cell_idx = lengths_to_run_ids(n_darts)
    darts = splitmix64(cell_hashes[cell_idx], concat_ranges(0, n_darts))
    strip_idx = strip_idx[cell_idx]
    ranks = cell_ranks[cell_idx] + _hashes_to_uniform(darts)

    below_limit = np.flatnonzero(ranks < rank_limits[strips.owner[strip_idx]])
    strip_idx = strip_idx[below_limit]
    ranks = ranks[below_limit]
    darts = splitmix64(darts[below_limit])
    hits = _hashes_to_uniform(darts) < strips.weight[strip_idx]
    coordinates = (darts[hits].astype(np.uint32) % min_ranks.shape[1]).astype(np.int64)
    np.minimum.at(
        min_ranks.ravel(),
        strips.owner[strip_idx[hits]] * min_ranks.shape[1] + coordinates,
        ranks[hits],
    )


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return the minimum dart rank for each set and coordinate. The rank also identifies the dart.

    A set with zero total weight has infinite ranks.
    """
    strips = sets.strips()
    total_weights = sets.totals()
    min_ranks = np.full((sets.n_sets, n_hashes), np.inf)
    # This many darts fill every coordinate for about 90% of sets. The rest retry with a doubled rank limit.
    expected_darts = n_hashes * (math.log(n_hashes) + 2)
    rank_limits = np.divide(
        expected_darts,
        total_weights,
        out=np.zeros(sets.n_sets),
        where=total_weights > 0,
    )
    while rank_limits.any():
        _throw_darts(strips, rank_limits, min_ranks)
        rank_limits *= 2 * np.isinf(min_ranks).any(axis=1)
    return min_ranks


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key for each band of each signature. Different bands get different keys."""
    coordinate_hashes = splitmix64(
        signatures.view(np.uint64), np.arange(signatures.shape[1])
    )
    return (
        coordinate_hashes.reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
