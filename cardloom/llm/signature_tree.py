"""A Jaccard self-join of a bounded number of sets, by dual traversal of a signature tree.

The leaves are the sets, sorted by size. Each node stores the bitwise OR of its subtree's token bitmaps and the range
of its set sizes. These give an upper bound on the overlap between any set under one node and any set under another.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_BITS_PER_TOKEN = 8
_PAIRS_AT_ONCE, _WORDS_AT_ONCE = 2**13, 2**19


class Level(NamedTuple):
    """The nodes at one level of the tree.

    `shared` and `hidden` are maxima over the sets in a node's subtree. `shared` counts a set's tokens that also occur
    in any other set. `hidden` counts its bit collisions: tokens mapped to a bit already set by another of its tokens.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    hidden: np.ndarray

    @classmethod
    def of_sets(cls, sets: Sequence[np.ndarray]) -> "Level":
        sizes = np.array([len(tokens) for tokens in sets])
        _, codes, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # A token that occurs in only one set can't contribute to an overlap, so it isn't assigned a bit.
        is_shared = frequencies > 1
        bitmap_words = (
            1 + min(int(is_shared.sum()), int(_BITS_PER_TOKEN * sizes.mean())) // 64
        )
        shared_mask = is_shared[codes]
        set_indices = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
        bits = (np.cumsum(is_shared)[codes[shared_mask]] % (64 * bitmap_words)).astype(
            np.uint64
        )
        bitmaps = np.zeros((len(sets), bitmap_words), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (set_indices, bits >> np.uint64(6)),
            np.uint64(1) << (bits & np.uint64(63)),
        )
        shared_counts = np.bincount(set_indices, minlength=len(sets))
        return cls(
            bitmaps, sizes, sizes, shared_counts, shared_counts - _popcount(bitmaps)
        )

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.bitmaps), _FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity reaches `threshold`."""
        common_bits = _popcount(self.bitmaps[left] & self.bitmaps[right])
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        size_bound = np.minimum(self.largest, self.shared)
        overlap = np.minimum(
            bitmap_bound, np.minimum(size_bound[left], size_bound[right])
        )
        union = (
            np.maximum(self.smallest[left], overlap)
            + np.maximum(self.smallest[right], overlap)
            - overlap
        )
        return overlap * threshold.denominator >= union * threshold.numerator


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the cluster `labels` of the non-empty `sets` after merging every pair with similarity >= `threshold`.

    Node pairs whose sets are already in one cluster are skipped, so n near-duplicates cost about n comparisons.
    """
    order = np.lexsort(
        ([tokens[0] for tokens in sets], [len(tokens) for tokens in sets])
    )
    sets, labels = [sets[index] for index in order], labels[order]
    levels = [leaves := Level.of_sets(sets)]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    batch_size = min(_PAIRS_AT_ONCE, 1 + _WORDS_AT_ONCE // leaves.bitmaps.shape[1])
    child_offsets = np.indices((_FANOUT, _FANOUT)).reshape(2, 1, -1)

    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        starts = np.arange(0, len(sets), _FANOUT**height)
        min_labels = np.minimum.reduceat(labels, starts)
        max_labels = np.maximum.reduceat(labels, starts)
        pairs = pairs[:, min_labels[pairs].min(axis=0) < max_labels[pairs].max(axis=0)]
        pairs = pairs[:, levels[height].may_link(*pairs, threshold)]
        if height:
            child_pairs = (_FANOUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
            child_pairs = child_pairs[
                :,
                (child_pairs[0] <= child_pairs[1])
                & (child_pairs[1] < len(levels[height - 1].bitmaps)),
            ]
            stack += [
                (height - 1, child_pairs[:, start : start + batch_size])
                for start in range(0, child_pairs.shape[1], batch_size)
            ]
            continue
        for left, right in pairs.T.tolist():
            if labels[left] != labels[right] and _similar(
                sets[left], sets[right], threshold
            ):
                labels[labels == labels[right]] = labels[left]
    return labels[np.argsort(order)]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )
