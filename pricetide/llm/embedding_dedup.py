"""Near-duplicate vector detection using sorted random projections.

Each pass sorts the vectors by a locality-sensitive hash (LSH) key that concatenates the signs of
random projections (Charikar, 2002; Ravichandran et al., 2005). A vector is compared with the next
``window`` vectors in that order and with all vectors that share its key prefix, so buckets larger
than the window lose no links. Candidate pairs are verified by exact cosine similarity, and the
links from all passes are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricetide.llm.arrays import union_components
from pricetide.llm.batches import Columns, map_groups, map_values
from pricetide.llm.components import label_components_by_min_node
from pricetide.operators.skew import lookup_join
from pricetide.sources.scratch import measured

_KEY_BITS = 48
# Each pass is partitioned into segments of about 2**4 windows, which tasks sort independently.
_SEGMENT_BITS = 4
_ROWS_PER_BATCH = 256
_SEGMENT_KEY = ["label", "dimensions", "pass", "segment"]
_LINKS_SCHEMA = "serial long, partner long, n_links long, a long, b long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    window: int = 32,
    recall: float = 0.999,
    slice_rows: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    The input has ``vec_id``, ``embedding`` and ``label``. Two rows are linked if their labels and
    dimensions match and their cosine similarity is at least ``threshold``. Enough passes are run
    to find a pair exactly at the threshold with probability ``recall``. ``component_id`` is the
    smallest id in the row's connected component.

    Identical vectors, including duplicate rows, are compared once and linked to each other. A
    segment with more than ``slice_rows`` vectors is split into slices, with one task per pair of
    slices; its links are counted within the task rather than emitted as pairs. A row has no links
    if its id or label is null, or if its vector is null, zero or contains a null or non-finite
    element. Rows with a null id are kept and belong to no component.
    """
    content_cols = col("label"), col("embedding")
    digest = struct(xxhash64(*content_cols), xxhash64(lit("again"), *content_cols))
    hashed_vectors = vectors.select(
        col("vec_id").cast("bigint"),
        *content_cols,
        when(_is_valid_vector(), digest).alias("digest"),
    )
    distinct_vectors = measured(
        hashed_vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            *(first(name).alias(name) for name in ("label", "embedding")),
        )
        .withColumn("serial", monotonically_increasing_id())
    )
    (max_label_count,) = (
        distinct_vectors.groupBy("label")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    passes = ProjectionPasses.sized_for(max_label_count, threshold, window, recall)
    tiles = _assign_tiles(distinct_vectors, passes, slice_rows)
    links = measured(
        map_groups(tiles, [*_SEGMENT_KEY, "low", "high"], passes.compare, _LINKS_SCHEMA)
    )

    partial_counts = links.select("serial", "partner", "n_links")
    link_counts = (
        partial_counts.where(isnull("partner"))
        .union(partial_counts.where(isnotnull("partner")).distinct())
        .groupBy("serial")
        .agg(F.sum("n_links").alias("n_links"))
    )
    components = label_components_by_min_node(
        links.select("a", "b").where("a != b").distinct()
    )
    duplicates = (
        distinct_vectors.join(link_counts, "serial", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
        .where("n_links > 0")
    )
    component_id = coalesce("component_id", "vec_id")
    annotated_vectors = lookup_join(
        hashed_vectors.select("vec_id", "digest"),
        duplicates,
        ["digest"],
        "vec_id",
        "left",
    )
    return annotated_vectors.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _assign_tiles(
    distinct_vectors: DataFrame, passes: "ProjectionPasses", slice_rows: int
) -> DataFrame:
    """Assign each vector to a segment per pass and replicate it once per slice of that segment."""
    keyed_vectors = measured(
        distinct_vectors.drop("digest").withColumns(
            {
                "keys": map_values("embedding", passes.keys, "array<long>"),
                "dimensions": size("embedding"),
            }
        )
    )
    segmented_vectors = keyed_vectors.select(
        "*", posexplode("keys").alias("pass", "key")
    ).withColumn(
        "segment", shiftright("key", _KEY_BITS - passes.shared_bits + _SEGMENT_BITS)
    )
    oversized_segments = (
        segmented_vectors.groupBy(*_SEGMENT_KEY)
        .agg(ceil(F.count("*") / slice_rows).alias("slices"))
        .where("slices > 1")
    )
    n_slices = coalesce("slices", lit(1))
    return (
        lookup_join(
            segmented_vectors, oversized_segments, _SEGMENT_KEY, "serial", "left"
        )
        .withColumn("slice", pmod(xxhash64("node", "key"), n_slices))
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("slices", "other")
    )


@dataclass(frozen=True)
class ProjectionPasses:
    """``count`` LSH passes, each comparing all vectors with the same ``shared_bits``-bit prefix."""

    threshold: float
    window: int
    shared_bits: int
    count: int

    @classmethod
    def sized_for(cls, n_rows: int, threshold: float, window: int, recall: float):
        """Size the passes to reach ``recall`` with about ``window`` unrelated vectors per prefix."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        shared_bits = max(_SEGMENT_BITS, (n_rows // window).bit_length())
        miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** shared_bits
        n_passes = (
            math.ceil(math.log(1 - recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )
        return cls(threshold, window, shared_bits, n_passes)

    def keys(self, embeddings: pa.Array) -> list[np.ndarray]:
        """Compute each vector's sort key for every pass."""
        lengths = pc.list_value_length(embeddings).to_numpy()
        keys = np.zeros((len(lengths), self.count), np.int64)
        for length in np.unique(lengths):
            unit_vectors = _normalize_embeddings(
                embeddings.filter(lengths == length), length
            )
            for pass_index in range(self.count):
                hyperplanes = np.random.default_rng(pass_index).standard_normal(
                    (length, _KEY_BITS)
                )
                keys[lengths == length, pass_index] = (
                    unit_vectors @ hyperplanes > 0
                ) @ (1 << np.arange(_KEY_BITS))
        return list(keys)

    def compare(self, tile: pa.Table) -> Columns:
        """Find the links within one segment, or between two of its slices.

        A pair that shares a key prefix is counted only in the first pass where it does. Other pairs
        are found only by the sliding window, possibly in several passes, so they are emitted with
        a ``partner`` for later deduplication. Columns ``a`` and ``b`` are edges that span the
        tile's connected components.
        """
        tile = tile.sort_by([("key", "ascending"), ("node", "ascending")])
        serial_ids, node_ids, copies = (
            tile[name].to_numpy() for name in ("serial", "node", "copies")
        )
        keys = pc.list_flatten(tile["keys"]).to_numpy().reshape(len(tile), -1)
        prefixes = np.ascontiguousarray(keys.T >> _KEY_BITS - self.shared_bits)
        current_pass = tile["pass"][0].as_py()

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        window_pairs = [np.zeros((2, 0), np.int64)]
        for pairs in self._verified_pairs(tile, prefixes[current_pass]):
            first_pass = np.full(pairs.shape[1], -1)
            for pass_index in reversed(range(self.count)):
                first_pass[
                    prefixes[pass_index][pairs[0]] == prefixes[pass_index][pairs[1]]
                ] = pass_index
            left, right = pairs[:, first_pass == current_pass]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            window_pairs += [pairs[:, first_pass < 0], pairs[::-1, first_pass < 0]]
            union_components(roots, *pairs)

        min_node_ids = node_ids.copy()
        np.minimum.at(min_node_ids, roots, node_ids)
        linked_rows, (source_rows, partner_rows) = np.flatnonzero(
            link_counts
        ), np.concatenate(window_pairs, axis=1)
        output_rows = np.concatenate((linked_rows, source_rows))
        return {
            "serial": serial_ids[output_rows],
            "partner": [None] * len(linked_rows) + serial_ids[partner_rows].tolist(),
            "n_links": np.concatenate((link_counts[linked_rows], copies[partner_rows])),
            "a": node_ids[output_rows],
            "b": min_node_ids[roots[output_rows]],
        }

    def _verified_pairs(self, tile: pa.Table, prefixes: np.ndarray):
        unit_vectors = _normalize_embeddings(
            tile["embedding"], tile["dimensions"][0].as_py()
        )
        candidate_ends = np.maximum(
            np.arange(len(tile)) + self.window + 1,
            np.searchsorted(prefixes, prefixes, "right"),
        )
        slice_ids = tile["slice"].to_numpy()
        is_single_slice = tile["low"][0] == tile["high"][0]
        for start in range(0, len(tile), _ROWS_PER_BATCH):
            batch_rows = slice(start, start + _ROWS_PER_BATCH)
            cosines = (
                unit_vectors[batch_rows]
                @ unit_vectors[start : candidate_ends[batch_rows].max()].T
            )
            left, right = pairs = (
                np.stack(np.nonzero(cosines >= self.threshold)) + start
            )
            is_candidate = (left < right) & (right < candidate_ends[left])
            yield pairs[
                :,
                is_candidate
                & (is_single_slice | (slice_ids[left] != slice_ids[right])),
            ]


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    # Scaling by a power of two is exact and avoids overflow or underflow when computing the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
