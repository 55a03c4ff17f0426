"""Word shingle sets and a global rarest-first ordering of shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    changes,
    to_ragged_array,
    concat_ranges,
)
from pricetide.llm.batches import arrow_schema, prepare_workers, slices
from pricetide.llm.words import SpanHasher, Words

_NUM_STRIPES = 256
_COUNTERS_SCHEMA = "stripe int, counts binary"

ShingleSets = tuple[np.ndarray, np.ndarray]


class Shingles:
    """64-bit hashes of all ``size``-word shingles in a batch of texts, after ASCII lowercasing.

    A text with fewer words forms a single shingle. Null text or text with no words has none.
    """

    def __init__(self, texts: pa.Array, size: int):
        self._words = words = Words(texts, fold_case=True)
        width = np.minimum(words.counts, size)
        self.counts = np.where(width > 0, words.counts - width + 1, 0)
        self._start = concat_ranges(words.bounds[:-1], self.counts)
        self._stop = self._start + np.repeat(width, self.counts)
        self.hashes = SpanHasher(words.hashes())(self._start, self._stop)

    def letters(self) -> np.ndarray:
        """Return the total byte length of the words in each shingle."""
        byte_offsets = counts_to_offsets(self._words.stop - self._words.start)
        return byte_offsets[self._stop] - byte_offsets[self._start]

    def sets(self, values: np.ndarray | None = None) -> ShingleSets:
        """Return each text's sorted distinct hashes (or ``values``, if given) and their offsets."""
        values = (self.hashes if values is None else values).copy()
        offsets = counts_to_offsets(self.counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            values[start:stop].sort()
        is_first = changes(values)
        is_first[offsets[:-1][self.counts > 0]] = True
        distinct_idx = np.flatnonzero(is_first)
        return values[distinct_idx], np.searchsorted(distinct_idx, offsets)


@dataclass(frozen=True)
class RarityOrder:
    """Orders shingles by approximate frequency, then by descending length, then by hash.

    Prefix filtering is exact under any fixed order. This order keeps boilerplate and stop words out
    of the prefixes, using a frequency table whose size is independent of the corpus.
    """

    commonness: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, size: int, counter_bits: int) -> "RarityOrder":
        """Build the order by counting ``text`` shingles in ``2**counter_bits`` hash buckets."""
        n_counters = max(_NUM_STRIPES, 1 << counter_bits)
        schema = arrow_schema(_COUNTERS_SCHEMA)

        def to_stripe_batch(
            stripe_ids: np.ndarray, counts: np.ndarray
        ) -> pa.RecordBatch:
            offsets = np.arange(len(stripe_ids) + 1) * (n_counters // _NUM_STRIPES)
            columns = {
                "stripe": stripe_ids,
                "counts": to_binary_array(counts.ravel(), offsets),
            }
            return pa.RecordBatch.from_pydict(columns, schema)

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_counters, np.float32)
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    hashes = Shingles(batch["text"][row_slice], size).hashes
                    np.add.at(
                        counts, hashes.view(np.int64) & (n_counters - 1), np.float32(1)
                    )
            if counts.any():
                yield to_stripe_batch(np.arange(_NUM_STRIPES), counts)

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                rows = to_ragged_array(batch["counts"], np.float32)[0].reshape(
                    len(batch), -1
                )
                for stripe_id, row in zip(batch["stripe"].to_pylist(), rows):
                    totals[stripe_id] = totals.get(stripe_id, 0) + row.astype(
                        np.float64
                    )
            if totals:
                yield to_stripe_batch(
                    np.array(list(totals)), np.array(list(totals.values()), np.float32)
                )

        prepare_workers(docs.sparkSession)
        partial_counts_df = docs.select("text").mapInArrow(
            count_shingles, _COUNTERS_SCHEMA
        )
        merged_counts = (
            partial_counts_df.repartition("stripe")
            .mapInArrow(merge_counts, _COUNTERS_SCHEMA)
            .toArrow()
        )
        counts = to_ragged_array(merged_counts.sort_by("stripe")["counts"], np.float32)[
            0
        ]
        if not len(counts):
            return cls(np.zeros(n_counters, np.uint8))
        # Most counters only hold hash collisions of rare shingles, so subtract the median as noise.
        noise_floor = np.median(counts)
        excess = np.maximum(counts - noise_floor, 0) / (noise_floor / 2 + 8)
        return cls(np.minimum(np.log2(1 + excess), 15).astype(np.uint8))

    def ranks(self, shingles: Shingles) -> np.ndarray:
        """Return a 64-bit sort key for each shingle under this order."""
        counter_idx = shingles.hashes.view(np.int64) & (len(self.commonness) - 1)
        length_rank = 15 - np.minimum(shingles.letters() // 3, 15).astype(np.uint8)
        high_byte = (self.commonness[counter_idx] << 4 | length_rank).astype(np.uint64)
        return high_byte << np.uint64(56) | shingles.hashes >> np.uint64(8)
