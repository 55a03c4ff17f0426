"""Per-word tokenization cache for tokenizers whose tokens never cross word boundaries."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    mix64,
    to_ragged_array,
    concat_ranges,
)
from pricetide.llm.words import LOW_BYTE_MASKS

_BYTES = np.arange(256)
# Whether a character starting with this byte is guaranteed not to be whitespace.
_STARTS_VISIBLE = ~np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# A cache key packs a word's bytes and length into three 64-bit lanes. Longer words are not cached.
_LANES = 3
_MAX_WORD_BYTES = 8 * _LANES - 1

TokenIds = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Splits texts into words at guaranteed token boundaries and caches each word's token ids.

    ``tokenize`` receives the uncached words and returns their flattened token ids and per-word
    offsets. The cache is a hash table with linear probing. Lookups are vectorized over each batch,
    and the table is cleared once it reaches ``max_words``.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], TokenIds], max_words: int = 1 << 21
    ):
        self._tokenize = tokenize
        self._max_words = max_words
        self._clear()

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the flattened token ids and per-text offsets. Null texts have no tokens."""
        if self._n_words == self._max_words:
            self._clear()
        content, offsets = to_ragged_array(texts, np.uint8)
        split_points = _find_safe_split_points(content, offsets)
        keys = _build_cache_keys(content, split_points)
        extents = self._find(keys)
        misses = np.flatnonzero(extents < 0)
        if len(misses):
            extents[misses] = self._learn(
                to_binary_array(content, split_points).take(misses)
            )
        counts = extents & 0xFFFFFFFF
        ids = self._ids[concat_ranges(extents >> 32, counts)]
        return ids, counts_to_offsets(counts)[np.searchsorted(split_points, offsets)]

    def _clear(self) -> None:
        """Reset the cache. Slots hold an entry index (0 if empty); entries hold a key and an extent."""
        self._slots = np.zeros(2 << (self._max_words - 1).bit_length(), np.int32)
        self._entries = np.zeros((self._max_words + 1, _LANES + 1), np.uint64)
        self._ids = np.zeros(0, np.int32)
        self._n_words = self._n_ids = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Look up each word's extent (packed token offset and count), or -1 on a cache miss."""
        extents = np.full(keys.shape[1], -1)
        pending = np.arange(len(extents))
        slots = self._first_slots(keys)
        while len(pending):
            entry_idx = self._slots[slots]
            entries = self._entries.take(entry_idx, axis=0).T
            is_hit = (
                (entries[0] == keys[0])
                & (entries[1] == keys[1])
                & (entries[2] == keys[2])
            )
            extents[pending] = np.where(is_hit, entries[_LANES].view(np.int64), -1)
            collisions = np.flatnonzero(~is_hit & (entry_idx > 0))
            pending = pending[collisions]
            keys = keys[:, collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return extents

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize uncached words, cache as many as fit, and return each word's extent."""
        encoded = words.dictionary_encode()
        ids, token_offsets = self._tokenize(encoded.dictionary)
        content, byte_offsets = to_ragged_array(encoded.dictionary, np.uint8)
        is_cacheable = np.diff(byte_offsets) <= _MAX_WORD_BYTES
        is_cacheable &= np.cumsum(is_cacheable) <= self._max_words - self._n_words

        # Store the token ids of non-cacheable words last so that the next batch overwrites them.
        order = np.argsort(~is_cacheable, kind="stable")
        counts = np.diff(token_offsets)
        starts = np.empty_like(counts)
        starts[order] = self._n_ids + counts_to_offsets(counts[order])[:-1]
        if len(self._ids) < (required_size := self._n_ids + len(ids)):
            self._ids = np.resize(self._ids, required_size + required_size // 2)
        self._ids[self._n_ids : required_size] = ids[
            concat_ranges(token_offsets[order], counts[order])
        ]
        self._n_ids += int(counts[is_cacheable].sum())

        extents = starts << 32 | counts
        self._insert(
            _build_cache_keys(content, byte_offsets)[:, is_cacheable],
            extents[is_cacheable],
        )
        return extents[encoded.indices.to_numpy()]

    def _insert(self, keys: np.ndarray, extents: np.ndarray) -> None:
        entry_idx = self._n_words + 1 + np.arange(len(extents))
        self._n_words += len(entry_idx)
        self._entries[entry_idx] = np.column_stack((*keys, extents.view(np.uint64)))
        slots = self._first_slots(keys)
        while len(entry_idx):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entry_idx[is_free]
            collided = self._slots[slots] != entry_idx
            entry_idx = entry_idx[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        combined = keys[0] + keys[1] * np.uint64(0x1000193) + keys[2]
        return mix64(combined).view(np.int64) & (len(self._slots) - 1)


def _build_cache_keys(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = np.append(content, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    starts, sizes = offsets[:-1], np.diff(offsets)
    keys = np.zeros((_LANES, len(starts)), np.uint64)
    keys[0] = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    for lane in range(1, _LANES):
        word_idx = np.flatnonzero(sizes > 8 * lane)
        lane_sizes = (
            np.minimum(sizes[word_idx], min(8 * lane + 8, _MAX_WORD_BYTES)) - 8 * lane
        )
        keys[lane, word_idx] = (
            uint64_view[starts[word_idx] + 8 * lane] & LOW_BYTE_MASKS[lane_sizes]
        )
    keys[-1] |= (np.minimum(sizes, _MAX_WORD_BYTES + 1) << 56).view(np.uint64)
    return keys


def _find_safe_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can cross.

    Splits at text boundaries, before a space that precedes a word, on both sides of a newline that
    precedes a word, and before a period or comma that follows a letter.
    """
    current_bytes = content[:-1]
    next_bytes = content[1:]
    separator_idx = np.flatnonzero(
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    )
    separator_idx = separator_idx[_STARTS_VISIBLE[next_bytes[separator_idx]]]
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_split = np.zeros(len(content) + 1, bool)
    is_split[offsets] = is_split[separator_idx] = True
    is_split[separator_idx[current_bytes[separator_idx] == ord("\n")] + 1] = True
    is_split[before_punctuation[_IS_LETTER[current_bytes[before_punctuation]]] + 1] = (
        True
    )
    return np.flatnonzero(is_split)
