"""Exact pairwise weighted Jaccard similarity between two size-bounded blocks of sets."""

from typing import NamedTuple

import numpy as np

from premium_ledger.llm.arrays import lengths_to_offsets, concat_ranges, iter_run_slices
from premium_ledger.llm.darts import WeightedSets

# One sparse update of a pair's count costs about as much as this many multiply-adds in a dense matrix product.
DENSE_SPEEDUP = 300
DENSE_COLUMNS = 1024
MATCHES_PER_STEP = 1 << 21


class InvertedIndex(NamedTuple):
    """A block's (set, element) postings, sorted by element. Both indices are 0-based."""

    owner: np.ndarray
    element: np.ndarray


def _add_dense_overlaps(
    overlap: np.ndarray, left: InvertedIndex, right: InvertedIndex, n_elements: int
) -> None:
    """Add the counts of shared frequent elements to ``overlap`` by multiplying indicator matrices."""

    def build_indicator_matrix(
        index: InvertedIndex, n_sets: int, start: int
    ) -> np.ndarray:
        owner, element = index
        chunk = slice(*np.searchsorted(element, [start, start + DENSE_COLUMNS]))
        matrix = np.zeros((n_sets, min(DENSE_COLUMNS, n_elements - start)), np.float32)
        matrix[owner[chunk], element[chunk] - start] = 1
        return matrix

    for start in range(0, n_elements, DENSE_COLUMNS):
        overlap += (
            build_indicator_matrix(left, overlap.shape[0], start)
            @ build_indicator_matrix(right, overlap.shape[1], start).T
        )


def _add_sparse_overlaps(
    overlap: np.ndarray, left: InvertedIndex, right: InvertedIndex, n_elements: int
) -> None:
    """Add the counts of shared rare elements to ``overlap`` by scanning each element's posting list."""
    posting_lengths = np.bincount(right.element, minlength=n_elements)
    starts = lengths_to_offsets(posting_lengths)[left.element]
    match_counts = posting_lengths[left.element]
    for chunk in iter_run_slices(
        lengths_to_offsets(match_counts)[:-1] // MATCHES_PER_STEP
    ):
        rows = np.repeat(left.owner[chunk], match_counts[chunk])
        columns = right.owner[concat_ranges(starts[chunk], match_counts[chunk])]
        np.add.at(overlap.ravel(), rows * overlap.shape[1] + columns, 1.0)


def pairwise_similarities(
    sets: WeightedSets, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity of each left set to each right set. Weights must be whole numbers."""
    strips = sets.strips()
    order = np.argsort(strips.element)
    owner = strips.owner[order]
    hashes = strips.element[order]
    element = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    match_counts = np.bincount(element, is_left[owner]) * np.bincount(
        element, is_right[owner]
    )

    def build_inverted_index(
        set_mask: np.ndarray, element_mask: np.ndarray
    ) -> InvertedIndex:
        is_selected = set_mask[owner] & element_mask[element]
        return InvertedIndex(
            np.cumsum(set_mask)[owner[is_selected]] - 1,
            np.cumsum(element_mask)[element[is_selected]] - 1,
        )

    overlap = np.zeros((is_left.sum(), is_right.sum()))
    is_frequent = match_counts * DENSE_SPEEDUP > max(overlap.size, DENSE_SPEEDUP)
    for add_overlaps, element_mask in (
        (_add_dense_overlaps, is_frequent),
        (_add_sparse_overlaps, (match_counts > 0) & ~is_frequent),
    ):
        add_overlaps(
            overlap,
            build_inverted_index(is_left, element_mask),
            build_inverted_index(is_right, element_mask),
            element_mask.sum(),
        )
    totals = sets.totals()
    return overlap / (totals[is_left, None] + totals[is_right] - overlap)


def spanning_forest_links(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and their roots: the fewest edges that preserve the connected components of ``adjacency``.

    ``left`` labels the rows and ``right`` the columns. Every root is a row label.
    """
    labels, label_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = label_indices[: len(left)], label_indices[len(left) :]
    roots = np.arange(len(labels))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        should_merge = np.zeros(len(labels), bool)
        should_merge[roots[right[adjacency[row]]]] = True
        roots[should_merge[roots]] = roots[left[row]]
    is_non_root = roots != np.arange(len(labels))
    return labels[is_non_root], labels[roots[is_non_root]]
