"""Set similarity join filters that prune dissimilar pairs with no false negatives.

The prefix, length and positional filters are from Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008. Pairing frequent elements within classes follows Wang et al., "Local similarity
search for unstructured text", 2016. The bitmap filter is from Sandes, Teodoro and Melo, 2020.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tallyline.llm.support.ragged import (
    RaggedArray,
    sizes_to_offsets,
    pairs,
    concat_ranges,
    run_offsets,
)
from tallyline.llm.support.words import mix64

# Supported bitmap widths, in 64-bit words.
_BITMAP_WIDTHS = 2 ** np.arange(8)
_CLASS_COUNTS = 4 ** np.arange(15)


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the length of each set's prefix that is guaranteed to share an element with any similar set."""
    return sizes + (-sizes * threshold.numerator // threshold.denominator) + 1


def prefix_keys(
    sets: RaggedArray, n_rare: np.ndarray, threshold: Fraction
) -> tuple[RaggedArray, np.ndarray]:
    """Return each set's blocking keys and the number of elements each key skips. Similar sets always share a key.

    Each set is ordered from rare to frequent and starts with ``n_rare`` rare elements. Rare elements in the prefix
    become single-element keys and are listed first. A frequent element would match a constant fraction of all sets,
    so frequent elements are only used in pairs. With elements partitioned into m classes, two of the first m + 1
    shared elements must be in the same class, so it is enough to pair same-class elements in a prefix extended by m.
    """
    lengths = prefix_lengths(sets.sizes, threshold)
    min_overlap = sets.sizes - lengths + 1
    single_keys = sets.heads(
        np.where(min_overlap > 1, np.minimum(n_rare, lengths), lengths)
    )
    parts = [(single_keys.owners, single_keys.values, single_keys.positions)]

    # A pair of sets is matched using the class count of the smaller set.
    min_classes = _class_count(min_overlap, threshold)
    max_classes = _class_count(sets.sizes, threshold)
    for n_classes in _CLASS_COUNTS[
        _CLASS_COUNTS <= max_classes.max(initial=0)
    ].tolist():
        selected = np.flatnonzero(
            (n_rare < lengths) & (min_classes <= n_classes) & (n_classes <= max_classes)
        )
        counts = (np.minimum(lengths + n_classes, sets.sizes) - n_rare)[selected]
        set_id = np.repeat(selected, counts)
        position = concat_ranges(n_rare[selected], counts)
        element = sets.values[sets.offsets[set_id] + position]
        n_skipped = np.maximum(position - n_classes, n_rare[set_id])
        class_keys = set_id * n_classes + (element % n_classes).view(np.int64)
        by_class = RaggedArray(
            np.argsort(class_keys, kind="stable"), run_offsets(np.sort(class_keys))
        )
        for pair in pairs(by_class.offsets[by_class.owners], by_class.positions):
            later, earlier = by_class.values[np.stack(pair)]
            parts.append(
                (
                    set_id[later],
                    mix64(element[earlier] + n_classes) ^ element[later],
                    n_skipped[later],
                )
            )

    set_ids, keys, n_skipped = map(np.concatenate, zip(*parts))
    order = np.argsort(set_ids, kind="stable")
    return (
        RaggedArray.from_sizes(keys[order], np.bincount(set_ids, minlength=len(sets))),
        n_skipped[order],
    )


def parity_bitmaps(sets: RaggedArray, threshold: Fraction) -> RaggedArray:
    """Build a bitmap for each set of hashes by flipping one bit per element.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. Bitmaps
    are wide enough for this bound to reject an unrelated set of the same size, which differs in about half the bits.
    """
    max_differences = sets.sizes * float(2 * (1 - threshold) / (1 + threshold))
    widths = _BITMAP_WIDTHS.take(
        np.searchsorted(64 * _BITMAP_WIDTHS, 2.7 * max_differences + 40), mode="clip"
    )
    offsets = sizes_to_offsets(widths)
    bits = (sets.values >> 32).view(np.int64) & np.repeat(64 * widths - 1, sets.sizes)
    flips = np.bincount(
        bits + np.repeat(64 * offsets[:-1], sets.sizes), minlength=64 * offsets[-1]
    )
    return RaggedArray(np.packbits(flips.astype(np.uint8) & 1).view(np.uint64), offsets)


def iter_candidate_pairs(
    groups: np.ndarray,
    sizes: np.ndarray,
    n_skipped: np.ndarray,
    bitmaps: RaggedArray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of entry pairs that belong to the same group and pass every filter.

    Each entry represents a set with its group's key, and a group's entries must be contiguous. A similar pair is
    guaranteed to pass in at least one group: the one where neither set has skipped an element of the other.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    keys = np.cumsum(np.diff(groups, prepend=groups[:1]) != 0) << 32 | sizes
    order = np.argsort(keys)
    keys, sizes, n_skipped, bitmaps = (
        keys[order],
        sizes[order].astype(np.int64),
        n_skipped[order],
        bitmaps.take(order),
    )

    # The unskipped elements must cover the minimum overlap required by the two set sizes. Solving for the other set's
    # size gives the positional filter, which reduces to the length filter when nothing is skipped.
    max_match_size = (sizes - n_skipped) * (
        numerator + denominator
    ) // numerator - sizes
    starts = np.arange(1, len(keys) + 1)
    ends = np.searchsorted(
        keys, keys - sizes + np.clip(max_match_size, 0, 2**31), "right"
    )

    folded = [
        (width, *_fold_bitmaps(bitmaps, width))
        for width in _BITMAP_WIDTHS[_BITMAP_WIDTHS <= bitmaps.sizes.max(initial=0)]
    ]
    for smaller, larger in pairs(starts, np.maximum(ends - starts, 0)):
        is_candidate = sizes[smaller] <= max_match_size[larger]
        smaller = smaller[is_candidate]
        larger = larger[is_candidate]
        widths = bitmaps.sizes[smaller]
        for width, words, column_indices in folded:
            left = smaller[widths == width]
            right = larger[widths == width]
            slack = (
                (sizes[left] + sizes[right])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            left_columns = column_indices[left]
            right_columns = column_indices[right]
            for word in words:
                slack -= np.bitwise_count(word[left_columns] ^ word[right_columns])
            yield order[left[slack >= 0]], order[right[slack >= 0]]


def _class_count(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Choose a class count close to the prefix length to minimize pairs, keeping it below the minimum overlap."""
    lengths = prefix_lengths(sizes, threshold)
    return _CLASS_COUNTS[
        np.searchsorted(
            _CLASS_COUNTS[1:], np.minimum(lengths, sizes - lengths), "right"
        )
    ]


def _fold_bitmaps(bitmaps: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XOR-fold bitmaps of at least ``width`` words to that width. Return them as matrix columns, with their indices."""
    is_wide = bitmaps.sizes >= width
    wide_bitmaps = bitmaps.take(is_wide)
    folded = np.bitwise_xor.reduceat(
        wide_bitmaps.values.reshape(-1, width), wide_bitmaps.offsets[:-1] // width
    )
    return folded.T.copy(), np.cumsum(is_wide) - 1
