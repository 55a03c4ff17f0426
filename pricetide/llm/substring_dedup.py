"""Exact substring deduplication: remove word sequences that occur more than once in a corpus.

1. Recompression assigns each window an anchor symbol. Consecutive windows with the same anchor form
   a *span*, and only spans are shuffled: about one row per twelve words.
2. A span with a unique anchor has no duplicates. If a whole span is duplicated, so are its windows.
3. When different spans share an anchor, such as at the ends of a copied passage, their windows are
   verified individually using 128-bit fingerprints.

Frequent passages cannot create hot keys: each task resolves duplicates within a batch locally and
emits only one row per batch for each shuffle key. The input is sorted first so that a task retried
after executor loss produces the same batches and the same output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lag,
    lead,
    struct,
    xxhash64,
    zeroifnull,
)

from pricetide.llm.arrays import changes, mix64, counts_to_group_indices, concat_ranges
from pricetide.llm.batches import Columns, wrap_input_row, map_texts, map_values
from pricetide.llm.bloom import BlockedBloomFilter
from pricetide.llm.recompression import find_anchors
from pricetide.llm.words import HASH_BASES, SpanHasher, Words
from pricetide.sources.scratch import measured, materialize_with_cleanup

ADDED_COLUMNS = "n_words", "n_removed", "removed_spans"

# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEY = ["doc", "version"]
_WINDOW_RANGE_SCHEMA = "doc long, version long, start int, count int"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_DEDUP_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}"
)


def remove_duplicate_substrings(docs: DataFrame, window: int) -> DataFrame:
    """Return all rows with every duplicated sequence of ``window`` words removed from ``text``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the original
    input, and all occurrences are removed, including those within one document. The remaining text
    keeps its spacing, and texts without duplicates are unchanged. ``ADDED_COLUMNS`` overwrite any
    columns with the same names; ``removed_spans`` holds word offsets into the input. Only texts with
    duplicates are shuffled.

    Null texts stay null and have no words. Texts shorter than a window are unchanged. Duplicate rows
    are treated like any other duplicate text, and ``doc_id`` may be null or non-unique.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    key = {"doc": zeroifnull(col("doc_id").cast("bigint")), "version": xxhash64("text")}
    keyed = wrap_input_row(docs, ADDED_COLUMNS, **key)
    texts = keyed.select(*_DOCUMENT_KEY, "row.text")
    duplicates = materialize_with_cleanup(
        lambda: _find_duplicate_windows(texts, window)
    )

    candidates, unmatched = BlockedBloomFilter(duplicates, _DOCUMENT_KEY).split(keyed)
    joined = candidates.join(duplicates, _DOCUMENT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    result = map_values(
        "row.text",
        partial(_remove_windows, window=window),
        _DEDUP_RESULT_SCHEMA,
        "windows",
    )
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    return (
        joined.select("row", result.alias("cut"))
        .select(row.alias("row"), "cut")
        .select("row.*", *(f"cut.{name}" for name in ADDED_COLUMNS))
    )


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each affected document's duplicate ``windows`` as ranges of start offsets."""
    spans = map_texts(
        texts.sortWithinPartitions(*_DOCUMENT_KEY),
        partial(_extract_anchored_spans, window=window),
        f"{_WINDOW_RANGE_SCHEMA}, route long, content long, recurs boolean, contested boolean",
    )
    window_spec = Window.partitionBy("route").orderBy("content")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equals_prev = _equals_neighbour(lag, window_spec)
    equals_next = _equals_neighbour(lead, window_spec)
    content_differs = F.min("content").over(full_frame) != F.max("content").over(
        full_frame
    )
    flagged = measured(
        spans.select(
            *_DOCUMENT_KEY,
            "start",
            "count",
            (col("recurs") | equals_prev | equals_next).alias("recurs"),
            (
                (content_differs | F.max("contested").over(full_frame)) & ~equals_prev
            ).alias("verify"),
        ).where("recurs OR verify")
    )

    unverified = measured(_collect_windows_by_document(flagged.where("verify")))
    candidates, _ = BlockedBloomFilter(unverified, _DOCUMENT_KEY).split(texts)
    windows = map_texts(
        candidates.join(unverified, _DOCUMENT_KEY).sortWithinPartitions(*_DOCUMENT_KEY),
        partial(_fingerprint_windows, window=window),
        f"{_WINDOW_RANGE_SCHEMA}, route long, content long, recurs boolean",
    )
    verified = windows.withColumn("recurs", col("recurs") | equals_prev | equals_next)
    return _collect_windows_by_document(
        flagged.unionByName(verified, allowMissingColumns=True).where("recurs")
    )


def _equals_neighbour(offset_fn, window_spec: Window) -> Column:
    return offset_fn("content").over(window_spec).eqNullSafe(col("content"))


def _collect_windows_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "count")).alias("windows")
    )


def _extract_anchored_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Extract a batch's spans. Only the first span per anchor uses that anchor as its shuffle key.

    That row records whether the span is duplicated within the batch (``recurs``) and whether a
    different span shares its anchor (``contested``). The remaining spans are already classified, so
    they get evenly distributed shuffle keys.
    """
    words = Words(batch["text"])
    hashes = words.hashes()
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchor_start, anchor_stop = find_anchors(hashes, window_starts, window)
    first_idx = np.flatnonzero(changes(anchor_start, anchor_stop))
    start = window_starts[first_idx]
    count = np.diff(first_idx, append=len(window_starts))
    anchor = SpanHasher(hashes, HASH_BASES[0])(
        anchor_start[first_idx], anchor_stop[first_idx]
    )
    content_hash = SpanHasher(hashes, HASH_BASES[1])(start, start + count + window - 1)

    order = np.lexsort((content_hash, anchor))
    start = start[order]
    count = count[order]
    anchor = anchor[order]
    content_hash = content_hash[order]
    is_new_anchor = changes(anchor)
    is_new_content = changes(anchor, content_hash)
    anchor_group = np.cumsum(is_new_anchor) - 1
    has_conflict = np.bincount(anchor_group, is_new_content)[anchor_group] > 1
    shuffle_key = np.where(is_new_anchor, anchor, mix64(anchor + content_hash))
    return _build_routed_rows(
        batch,
        words,
        start,
        count,
        shuffle_key,
        content_hash,
        is_new_content,
        contested=has_conflict,
    )


def _fingerprint_windows(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words(batch["text"])
    hashes = words.hashes()
    text_idx, start, count = _flatten_window_ranges(batch["windows"])
    start = concat_ranges(words.bounds[text_idx] + start, count)
    shuffle_key, content_hash = (
        SpanHasher(hashes, base)(start, start + window) for base in HASH_BASES
    )
    order = np.argsort(shuffle_key)
    start, shuffle_key, content_hash = (
        start[order],
        shuffle_key[order],
        content_hash[order],
    )
    is_first = changes(shuffle_key, content_hash)
    return _build_routed_rows(
        batch, words, start, np.ones_like(start), shuffle_key, content_hash, is_first
    )


def _build_routed_rows(
    batch: pa.RecordBatch,
    words: Words,
    start: np.ndarray,
    count: np.ndarray,
    shuffle_key: np.ndarray,
    content_hash: np.ndarray,
    is_first: np.ndarray,
    **flags: np.ndarray,
) -> Columns:
    """Emit the first row of each run of equal rows, then the rest, merged and keyed by position."""
    has_duplicate = np.roll(~is_first, -1)[is_first]
    dup_idx = np.flatnonzero(~is_first)[np.argsort(start[~is_first])]
    dup_text_idx = np.searchsorted(words.bounds, start[dup_idx], "right")
    _, dup_start, dup_stop = _joined(
        dup_text_idx, start[dup_idx], start[dup_idx] + count[dup_idx]
    )

    start = np.append(start[is_first], dup_start)
    count = np.append(count[is_first], dup_stop - dup_start)
    text_idx = np.searchsorted(words.bounds, start, "right") - 1
    doc, version = (batch[name].to_numpy()[text_idx] for name in _DOCUMENT_KEY)
    position_hash = mix64((doc + version + start)[len(has_duplicate) :].view(np.uint64))
    is_confirmed = np.ones(len(dup_start), bool)
    return {
        "doc": doc,
        "version": version,
        "start": start - words.bounds[text_idx],
        "count": count,
        "route": np.append(shuffle_key[is_first], position_hash).view(np.int64),
        "content": np.append(content_hash[is_first], np.zeros_like(position_hash)).view(
            np.int64
        ),
        "recurs": np.append(has_duplicate, is_confirmed),
        **{
            name: np.append(flag[is_first], ~is_confirmed)
            for name, flag in flags.items()
        },
    }


def _flatten_window_ranges(windows: pa.Array) -> tuple[np.ndarray, ...]:
    flat = windows.flatten()
    text_idx = counts_to_group_indices(windows.value_lengths().fill_null(0).to_numpy())
    return text_idx, flat.field("start").to_numpy(), flat.field("count").to_numpy()


def _joined(
    text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges within each text. The input must be sorted."""
    max_stop = np.maximum.accumulate(stop)
    is_new_range = changes(text_idx) | (start > np.roll(max_stop, 1))
    return (
        text_idx[is_new_range],
        start[is_new_range],
        max_stop[np.roll(is_new_range, -1)],
    )


def _remove_windows(texts: pa.Array, windows: pa.Array, window: int) -> Columns:
    """Remove the words covered by ``windows``. The output text is null for unchanged rows."""
    words = Words(texts)
    text_idx, start, count = _flatten_window_ranges(windows)
    start = words.bounds[text_idx] + start
    order = np.argsort(start)
    text_idx, start, stop = _joined(
        text_idx[order], start[order], (start + count + window - 1)[order]
    )

    # Also remove each span's trailing whitespace, or its leading whitespace at the end of a text.
    at_end = stop == words.bounds[text_idx + 1]
    at_start = start == words.bounds[text_idx]
    byte_start = np.where(at_end, words.stop[start - 1], words.start[start])
    byte_start = np.where(at_start, words.text_start[text_idx], byte_start)
    byte_stop = np.where(
        at_end, words.text_stop[text_idx], words.start.take(stop, mode="clip")
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    deduplicated: list[bytes | None] = [None] * len(texts)
    for i in np.unique(text_idx):
        text_spans = slice(span_offsets[i], span_offsets[i + 1])
        text_start = words.text_start[i]
        text_stop = words.text_stop[i]
        retained_ranges = zip(
            [text_start, *byte_stop[text_spans]], [*byte_start[text_spans], text_stop]
        )
        deduplicated[i] = b"".join(
            words.raw[begin:end] for begin, end in retained_ranges
        )

    endpoints = [
        (offset - words.bounds[text_idx]).astype(np.int32) for offset in (start, stop)
    ]
    return {
        "text": pa.array(deduplicated, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, stop - start, len(texts)).astype(np.int64),
        "removed_spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        ),
    }
