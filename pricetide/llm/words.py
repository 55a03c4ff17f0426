"""Vectorized word splitting and span hashing for batches of texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from pricetide.llm.arrays import mix64, to_ragged_array

WHITE_SPACE = b" \t\n\v\f\r"

# Longer words are hashed individually; the rest are hashed in vectorized eight-byte steps.
_LONG_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Arbitrary odd multipliers, for two independent polynomial hashes.
HASH_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class Words:
    """The words (runs of non-separator bytes) in a batch of texts, indexed across the whole batch.

    ``raw`` holds the texts, each prefixed with a space, and ``start`` and ``stop`` hold each word's
    byte offsets in it. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``. Null texts have none.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        content, offsets = to_ragged_array(texts, np.uint8)
        padded = np.insert(content, offsets[:-1], ord(" ")).tobytes() + b" " * 8
        self.raw = padded.lower() if fold_case else padded
        self.text_start = offsets[:-1] + np.arange(1, len(offsets))
        self.text_stop = self.text_start + np.diff(offsets)
        self.in_word = np.frombuffer(
            self.raw.translate(_build_word_byte_table(separators)), bool
        )
        transitions = np.flatnonzero(self.in_word[1:] != self.in_word[:-1])
        self.start = transitions[0::2] + 1
        self.stop = transitions[1::2] + 1
        self.bounds = np.append(
            np.searchsorted(self.start, self.text_start), len(self.start)
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        sizes = self.stop - self.start
        first_chunk = uint64_view[self.start] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_chunk + sizes.view(np.uint64) * np.uint64(HASH_BASES[0]))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                uint64_view[self.start[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self.raw[self.start[i] : self.stop[i]])
        return hashes


class SpanHasher:
    """Computes a position-independent hash of any span of word hashes in constant time."""

    def __init__(self, hashes: np.ndarray, base: int = HASH_BASES[0]):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(base, len(hashes)), out=self._sums[1:])
        self._undo = _powers(pow(base, -1, 1 << 64), len(hashes))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix64((self._sums[stop] - self._sums[start]) * self._undo[start])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@cache
def _build_word_byte_table(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))
