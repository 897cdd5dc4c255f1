"""Set similarity join within a single task, using a dual-tree traversal of signature trees.

Each leaf stores one set's size and a bitmap of the tokens it shares with any other set in the task.
An internal node stores the OR of its children's bitmaps and the range of their sizes. The number of
bits that two nodes share is an upper bound on the overlap of any sets below them, so a node pair
that cannot reach the threshold is pruned along with its descendants. For leaves the bound is exact.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FAN_OUT = 4

# Maximum number of bitmap words to compare in one array operation.
WORDS_PER_BATCH = 1 << 20


class Level(NamedTuple):
    """The nodes at one level of a signature tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def _compute_signatures(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and its lowest set bit, which similar sets usually share."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    token_to_bit = np.cumsum(token_counts > 1)
    is_shared = token_counts[token_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bits = token_to_bit[token_ids[is_shared]]
    n_words = token_to_bit[-1] // 64 + 1
    bitmaps = np.zeros(len(sets) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * n_words + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    lowest_bits = np.full(len(sets), n_words * 64)
    np.minimum.at(lowest_bits, set_ids, bits)
    return bitmaps.reshape(len(sets), n_words), lowest_bits


def _most_overlap(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    overlap = np.minimum(left.largest[a], right.largest[b])
    batch_size = WORDS_PER_BATCH // left.bitmaps.shape[1] + 1
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        shared_bit_counts = np.bitwise_count(
            left.bitmaps[a[batch]] & right.bitmaps[b[batch]]
        )
        overlap[batch] = np.minimum(
            overlap[batch], shared_bit_counts.sum(axis=1, dtype=np.int64)
        )
    return overlap


def find_candidate_node_pairs(
    left: Level, right: Level, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the node pairs that may contain similar sets, with upper bounds on their overlap.

    Only children of the parent level's candidate pairs are compared. Passing the same object as
    `left` and `right` performs a self-join, which returns each pair once.
    """
    if len(left.bitmaps) == len(right.bitmaps) == 1:
        a = b = np.zeros(1, np.int64)
    else:
        left_parents = left.parents()
        a, b, _ = find_candidate_node_pairs(
            left_parents, left_parents if right is left else right.parents(), threshold
        )
        child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a = np.add.outer(a * FAN_OUT, child_a).ravel()
        b = np.add.outer(b * FAN_OUT, child_b).ravel()
        is_valid = (a < len(left.bitmaps)) & (b < len(right.bitmaps))
        if right is left:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
    overlap = _most_overlap(left, right, a, b)
    min_total_size = np.maximum(left.smallest[a], overlap) + np.maximum(
        right.smallest[b], overlap
    )
    is_candidate = (
        overlap * threshold.denominator
        >= (min_total_size - overlap) * threshold.numerator
    )
    return a[is_candidate], b[is_candidate], overlap[is_candidate]


def find_similar_sets(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the indices `a` and `b` and the Jaccard similarity of pairs that meet the threshold.

    All sets must be non-empty. If all `sides` are 0, this is a self-join over all pairs; otherwise
    sets on side -1 are joined with sets on side 1.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps, lowest_bits = _compute_signatures(sets, sizes)
    order = np.lexsort((sizes, lowest_bits))
    left_ids = order[sides[order] <= 0]
    right_ids = order[sides[order] >= 0]
    if not len(left_ids) or not len(right_ids):
        return left_ids[:0], right_ids[:0], np.empty(0)
    left_leaves = Level(bitmaps[left_ids], sizes[left_ids], sizes[left_ids])
    right_leaves = (
        Level(bitmaps[right_ids], sizes[right_ids], sizes[right_ids])
        if sides.any()
        else left_leaves
    )
    a, b, overlap = find_candidate_node_pairs(left_leaves, right_leaves, threshold)
    a, b = left_ids[a], right_ids[b]
    similarity = overlap / (sizes[a] + sizes[b] - overlap)
    return a[a != b], b[a != b], similarity[a != b]
