"""Recompression (Jeż, 2015) of word sequences, used to give identical windows identical anchors.

Rounds alternate between compressing runs of one symbol and compressing pairs of symbols. A new
symbol's name is a hash of what it replaces, and one bit of that hash determines whether it pairs
with its right or left neighbour. Names are therefore globally consistent without a shared
dictionary: every task parses the interior of a substring identically regardless of its context,
and all rounds run within one Spark stage.
"""

from typing import NamedTuple

import numpy as np

from pricetide.llm.arrays import changes, mix64

_RUN = np.uint64(0xA0761D6478BD642F)
_PAIR = np.uint64(0xE7037ED1A0B428DB)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Symbols(NamedTuple):
    """One parse level. Symbol ``i`` is produced wherever the words ``[low[i], high[i])`` occur.

    That range is the symbol's *support*: it covers the symbol and the neighbours that determined
    its boundaries. Supports are in ascending order. A support that depends on a word outside the
    input extends out of bounds.
    """

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def with_runs_named(self) -> "Symbols":
        starts = np.flatnonzero(changes(self.name))
        run_lengths = np.diff(starts, append=len(self.name))
        names = self.name[starts]
        run_idx = np.flatnonzero(run_lengths > 1)
        names[run_idx] = mix64(
            names[run_idx] + run_lengths[run_idx].view(np.uint64) * _RUN
        )
        return self._supported(names, starts - 1, starts + run_lengths)

    def with_pairs_named(self, round_idx: int) -> "Symbols":
        is_left = (self.name & np.uint64(1 << round_idx)).astype(bool)
        is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
        starts = np.flatnonzero(~is_pair_end)
        names = self.name[starts]
        pair_idx = np.flatnonzero(np.append(is_pair_end, False)[starts + 1])
        names[pair_idx] = mix64(
            names[pair_idx] * _PAIR + self.name[starts[pair_idx] + 1]
        )
        # A symbol that can start a pair depends on its right neighbour; others depend on the left.
        last = starts + is_left[starts]
        return self._supported(names, last - 1, last)

    def _supported(
        self, names: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> "Symbols":
        sentinel = np.iinfo(self.high.dtype).max
        low = np.append(self.low, self.low.dtype.type(-1))[first]
        return Symbols(
            names, low, np.append(self.high, self.high.dtype.type(sentinel))[last]
        )


def parse(word_hashes: np.ndarray, depth: int) -> list[Symbols]:
    """Return the word-level symbols followed by ``depth`` levels of run and pair compression."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Symbols(word_hashes, positions, positions + 1)]
    for round_idx in range(depth):
        levels.append(levels[-1].with_runs_named().with_pairs_named(round_idx))
    return levels


def max_depth_for_window(window: int) -> int:
    """Return the deepest level whose typical support is shorter than half the window.

    At each level, symbols grow by a factor of 4/3 and supports by three lower-level symbols.
    """
    depth = 0
    while 1 + 9 * ((4 / 3) ** (depth + 1) - 1) < window / 2:
        depth += 1
    return depth


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the support of each window's anchor. ``starts`` must be in ascending order.

    The anchor is the symbol with the largest hash on the highest level that has a support fully
    inside the window. It depends only on the window's words, so identical windows have the same
    anchor at the same offset, and adjacent windows usually share an anchor.
    """
    low, high = np.zeros((2, len(starts)), np.int32)
    pending = np.arange(len(starts))
    levels = parse(word_hashes, max_depth_for_window(window)) if len(starts) else []
    while len(pending):
        level = levels.pop()
        start = starts[pending].astype(np.int32)
        first = np.searchsorted(level.low, start)
        stop = np.searchsorted(level.high, start + window, "right")
        has_anchor = first < stop
        anchor_idx = _range_argmax(level.name, first[has_anchor], stop[has_anchor])
        low[pending[has_anchor]], high[pending[has_anchor]] = (
            level.low[anchor_idx],
            level.high[anchor_idx],
        )
        pending = pending[~has_anchor]
    return low, high


def _range_argmax(
    names: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the argmax of each range by the upper 32 bits, breaking ties by lowest index."""
    priority = (np.append(names, np.uint64(0)) | _LOW_32_BITS_MASK) - np.arange(
        len(names) + 1, dtype="u8"
    )
    is_new_range = changes(starts, stops)
    maxima = np.maximum.reduceat(
        priority, np.column_stack((starts[is_new_range], stops[is_new_range])).ravel()
    )[::2]
    return (~maxima & _LOW_32_BITS_MASK).view(np.int64)[np.cumsum(is_new_range) - 1]
