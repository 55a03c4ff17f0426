"""Signature trees over token sets (Mamoulis, Cheung and Lian, 2003) with dual-tree traversal.

A leaf stores a set's bitmap and size. An internal node stores the OR of its children's bitmaps and
their size range, which give an upper bound on the overlap of any two sets under a pair of nodes.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from pricetide.llm.arrays import changes, counts_to_group_indices, union_components

FAN_OUT = 4
_BITMAP_WORDS_PER_BATCH = 1 << 19


class TreeLevel(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class SignatureTree:
    """Signature tree whose leaves are the sets indexed by ``members``, in that order."""

    def __init__(
        self, bitmaps: np.ndarray, sizes: np.ndarray, members: np.ndarray, height: int
    ):
        self.members = members
        self.levels = [TreeLevel(bitmaps[members], sizes[members], sizes[members])]
        for _ in range(height):
            child_level = self.levels[-1]
            starts = np.arange(0, len(child_level.smallest), FAN_OUT)
            reductions = zip((np.bitwise_or, np.minimum, np.maximum), child_level)
            self.levels.append(
                TreeLevel(
                    *(ufunc.reduceat(values, starts) for ufunc, values in reductions)
                )
            )

    def common_roots(self, roots: np.ndarray, depth: int) -> np.ndarray:
        """Return the component shared by each node's leaves at ``depth``, or -1 if they differ."""
        roots = roots[self.members]
        starts = np.arange(0, len(self.members), FAN_OUT**depth)
        min_root = np.minimum.reduceat(roots, starts)
        max_root = np.maximum.reduceat(roots, starts)
        return np.where(min_root == max_root, min_root, -1)


def cluster_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``. If the boolean
    mask ``sides`` is given, only sets on opposite sides are compared.
    """
    roots = np.arange(len(offsets) - 1)
    for left, right in _links(tokens, offsets, threshold, sides, roots):
        union_components(roots, left, right)
    return roots


def sum_neighbour_weights(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    sides: np.ndarray | None,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the total weight of each set's direct neighbours in the similarity graph."""
    totals = np.zeros_like(weights)
    for left, right in _links(
        tokens, offsets, threshold, sides, np.arange(len(weights))
    ):
        np.add.at(totals, left, weights[right])
        np.add.at(totals, right, weights[left])
    return totals


def _links(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    sides: np.ndarray | None,
    roots: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = np.diff(offsets)
    bitmaps = _build_bitmaps(tokens, sizes)
    # Sets with the same minimum token tend to be similar, so sort them into adjacent leaves.
    order = np.lexsort((sizes, tokens[offsets[:-1]]))
    members_by_side = (
        [order] if sides is None else [order[sides[order]], order[~sides[order]]]
    )
    height = next(h for h in range(64) if FAN_OUT**h >= max(map(len, members_by_side)))
    if all(map(len, members_by_side)):
        trees = [
            SignatureTree(bitmaps, sizes, members, height)
            for members in members_by_side
        ]
        yield from find_similar_pairs(trees[0], trees[-1], threshold, roots)


def find_similar_pairs(
    left_tree: SignatureTree,
    right_tree: SignatureTree,
    threshold: Fraction,
    roots: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar set pairs by traversing both trees depth-first in bounded batches.

    A node pair is pruned if its overlap upper bound is too small, or if all its leaves already
    share a component in ``roots``. At the leaves, the bound is the exact overlap.
    """
    batch_size = max(
        1, _BITMAP_WORDS_PER_BATCH // left_tree.levels[0].bitmaps.shape[1] // FAN_OUT**2
    )
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(left_tree.levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        depth, pairs = stack.pop()
        left_roots = left_tree.common_roots(roots, depth)
        right_roots = right_tree.common_roots(roots, depth)
        pairs = pairs[
            :,
            (left_roots[pairs[0]] != right_roots[pairs[1]])
            | (left_roots[pairs[0]] < 0),
        ]
        pairs = pairs[
            :,
            _may_reach(
                left_tree.levels[depth], right_tree.levels[depth], pairs, threshold
            ),
        ]
        if depth == 0:
            yield left_tree.members[pairs[0]], right_tree.members[pairs[1]]
            continue
        left, right = pairs = (pairs[:, :, None] * FAN_OUT + child_offsets).reshape(
            2, -1
        )
        in_bounds = (left < len(left_tree.levels[depth - 1].smallest)) & (
            right < len(right_tree.levels[depth - 1].smallest)
        )
        pairs = pairs[
            :, in_bounds & (left <= right) if left_tree is right_tree else in_bounds
        ]
        for start in range(0, pairs.shape[1], batch_size):
            stack.append((depth - 1, pairs[:, start : start + batch_size]))


def _may_reach(
    left_level: TreeLevel,
    right_level: TreeLevel,
    pairs: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    left, right = pairs
    shared_bits = np.bitwise_count(
        left_level.bitmaps[left] & right_level.bitmaps[right]
    ).sum(1, dtype=np.int64)
    overlap = np.minimum(
        shared_bits, np.minimum(left_level.largest[left], right_level.largest[right])
    )
    union = (
        np.maximum(left_level.smallest[left], overlap)
        + np.maximum(right_level.smallest[right], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build bitmaps with one bit per shared token. Tokens unique to one set cannot add overlap."""
    order = np.argsort(tokens)
    is_first = changes(tokens[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    bit_idx = np.cumsum(is_first[is_shared]) - 1
    words_per_set = bit_idx[-1] // 64 + 1 if len(bit_idx) else 1
    bitmaps = np.zeros(len(sizes) * words_per_set, np.uint64)
    word_idx = counts_to_group_indices(sizes)[order[is_shared]] * words_per_set + (
        bit_idx >> 6
    )
    np.add.at(bitmaps, word_idx, np.uint64(1) << (bit_idx & 63).view(np.uint64))
    return bitmaps.reshape(len(sizes), words_per_set)
