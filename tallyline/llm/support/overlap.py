"""Exact Jaccard similarity between sets in the same tile."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np

from tallyline.llm.support.ragged import RaggedArray, pairs, run_offsets

# Elements found in more than one in this many sets are cheaper to count by matrix multiplication than pairwise.
_COMMON_MIN_COUNT = 20
_COLUMNS_PER_PRODUCT = 2048


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction, so that rounding cannot exclude a similarity of exactly 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def find_similar_pairs(
    sets: RaggedArray, tiles: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j`` of sets in the same tile whose similarity is at least the threshold."""
    postings = _build_inverted_index(sets, tiles)
    # Prune sets that have too few shared elements to reach the threshold with any other set.
    n_shared = np.bincount(postings.values, minlength=len(sets))
    candidates = np.flatnonzero(
        (n_shared > 0)
        & (n_shared * threshold.denominator >= sets.sizes * threshold.numerator)
    )
    if len(candidates) < len(sets):
        postings = _build_inverted_index(sets.take(candidates), tiles[candidates])

    overlaps = _intersection_sizes(postings, len(candidates))
    scaled_sizes = sets.sizes[candidates] * threshold.numerator
    overlaps *= threshold.numerator + threshold.denominator
    overlaps -= scaled_sizes
    left, right = np.nonzero(np.triu(overlaps >= scaled_sizes[:, None], 1))
    return candidates[left], candidates[right]


def label_components(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    for left, right in edge_batches:
        while (unmerged := labels[left] != labels[right]).any():
            left = labels[left[unmerged]]
            right = labels[right[unmerged]]
            np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(labels, compressed := labels[labels]):
                labels = compressed
    return labels


def _build_inverted_index(sets: RaggedArray, tiles: np.ndarray) -> RaggedArray:
    """Return a posting list of set indices for each element shared by multiple sets in a tile."""
    keys = sets.values ^ tiles.view(np.uint64)[sets.owners]
    order = np.argsort(keys)
    postings = RaggedArray(sets.owners[order], run_offsets(keys[order]))
    return postings.take(postings.sizes > 1)


def _intersection_sizes(postings: RaggedArray, n_sets: int) -> np.ndarray:
    sizes = np.zeros((n_sets, n_sets), np.int64)
    is_common = postings.sizes * _COMMON_MIN_COUNT > n_sets

    rare = postings.take(~is_common)
    for left, right in pairs(rare.offsets[rare.owners], rare.sizes[rare.owners]):
        np.add.at(sizes.reshape(-1), rare.values[left] * n_sets + rare.values[right], 1)

    common_indices = np.flatnonzero(is_common)
    for start in range(0, len(common_indices), _COLUMNS_PER_PRODUCT):
        columns = postings.take(common_indices[start : start + _COLUMNS_PER_PRODUCT])
        incidence = np.zeros((n_sets, len(columns)), np.float32)
        incidence[columns.values, columns.owners] = 1
        np.add(sizes, incidence @ incidence.T, out=sizes, casting="unsafe")
    return sizes
