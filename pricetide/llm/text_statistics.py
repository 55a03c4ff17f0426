"""Document-level text statistics that are largely independent of language and length."""

import string

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import changes, counts_to_group_indices
from pricetide.llm.words import SpanHasher, Words

STATISTICS = (
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "line_break_share",
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_passage_share",
)

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CLASS_TABLES = [
    bytes(chr(byte) in members for byte in range(256)) for members in _BYTE_CLASSES
]
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_PASSAGE_WORDS = 20


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, all NaN if the text is null or has no words."""
    words = Words(texts)
    n_bytes = words.text_stop - words.text_start
    n_words = words.counts
    text_idx = counts_to_group_indices(n_words)
    hashes = words.hashes()
    lengths = words.stop - words.start
    raw = np.frombuffer(words.raw, np.uint8)
    has_letter = (
        _IS_LETTER[raw[words.start]] | _IS_LETTER[raw[words.start + lengths // 2]]
    )
    hasher = SpanHasher(hashes)

    def compute_byte_share(class_table: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.frombuffer(words.raw.translate(class_table), bool)
        )
        counts = np.searchsorted(positions, words.text_stop) - np.searchsorted(
            positions, words.text_start
        )
        return counts / np.maximum(n_bytes, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[words.bounds]) / np.maximum(
            n_words, 1
        )

    def compute_duplicate_ngram_share(n: int) -> np.ndarray:
        """Return the fraction of word n-grams that already occurred in the same text."""
        start = np.flatnonzero(
            np.arange(len(text_idx)) + n <= words.bounds[1:][text_idx]
        )
        shift = np.uint64(len(n_words).bit_length())
        keys = (
            text_idx[start].view(np.uint64) << (64 - shift)
            | hasher(start, start + n) >> shift
        )
        keys.sort()
        dup_text_idx = (keys[~changes(keys)] >> (64 - shift)).view(np.int64)
        return np.bincount(dup_text_idx, minlength=len(n_words)) / np.maximum(
            n_words - n + 1, 1
        )

    stats = np.column_stack(
        (
            *map(compute_byte_share, _CLASS_TABLES),
            average_over_words(lengths),
            average_over_words((lengths <= 3) & has_letter),
            average_over_words(~has_letter),
            average_over_words(~changes(hashes, text_idx)),
            compute_duplicate_ngram_share(3),
            compute_duplicate_ngram_share(_PASSAGE_WORDS),
        )
    )
    stats[n_words == 0] = np.nan
    return stats
