"""Exact top-k inner product search with block-max pruning (Mallia et al., 2024).

Each vector component is a term. Each block of documents with adjacent ids stores every term's
maximum, plus its minimum for negative query weights. Their query-weighted sum is an upper bound on
all scores in the block. A query visits blocks in descending order of upper bound, scores each using
its forward index, and stops once the bound is below its k-th best score.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pricetide.llm.arrays import changes, counts_to_group_indices, concat_ranges
from pricetide.llm.batches import Columns, map_groups
from pricetide.operators.skew import get_shuffle_partitions

_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERIES_PER_BATCH = 1024
_MAX_BLOCKS_PER_ROUND = 32
_MIN_BLOCKS_PER_SHARD = 64


def quantize_vector(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or null if it does not fit in an int32."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2**31 - 1, floor(scaled).cast("int"))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 32,
    components_per_task: int = 1 << 21,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` documents.

    Both inputs have ``vec_id`` and an integer array ``vector``. Both are split into shards of about
    ``components_per_task`` components, and each task searches one pair of shards; nothing is
    broadcast. Ties are broken by ascending id. ``skip_own`` excludes matches with the query's id.

    Rows are dropped if the id, vector or any component is null, or if the squared norm exceeds
    2**62, since scores could overflow. Shorter vectors are zero-padded. Queries are deduplicated;
    duplicate documents are ranked once per occurrence.
    """
    queries = _filter_valid_vectors(queries).distinct()
    corpus = _filter_valid_vectors(corpus)
    n_docs, doc_components = _estimate_input_size(corpus)
    n_batches = max(
        1, math.ceil(_estimate_input_size(queries)[1] / components_per_task)
    )
    tasks_per_batch = get_shuffle_partitions(corpus) // n_batches
    n_shards = max(
        1,
        math.ceil(doc_components / components_per_task),
        min(tasks_per_batch, n_docs // (block_rows * _MIN_BLOCKS_PER_SHARD)),
    )
    tiles = _shard_and_replicate(
        queries, True, ("batch", n_batches), ("shard", n_shards)
    ).unionByName(
        _shard_and_replicate(corpus, False, ("shard", n_shards), ("batch", n_batches))
    )
    search = partial(_search_tile, k=k, skip_own=skip_own, block_rows=block_rows)
    candidates = map_groups(
        tiles,
        ["batch", "shard"],
        search,
        "query_id long, draw long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "draw").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.select(col("vec_id").cast("bigint"), "vector").where(
        isnotnull("vec_id") & (squared_norm <= 2.0**62)
    )


def _estimate_input_size(df: DataFrame) -> tuple[int, int]:
    """Count rows and components, adding a per-row overhead to bound shards of short vectors too."""
    return tuple(df.agg(count("*"), zeroifnull(F.sum(size("vector") + 16))).first())


def _shard_and_replicate(
    df: DataFrame,
    is_query: bool,
    shard_by: tuple[str, int],
    replicate_by: tuple[str, int],
) -> DataFrame:
    """Hash-partition the rows into shards and replicate each row for every shard of the other input."""
    row_hash = xxhash64("vec_id", "vector")
    return df.select(
        "*",
        row_hash.alias("draw"),
        lit(is_query).alias("is_query"),
        pmod(row_hash, lit(shard_by[1])).cast("int").alias(shard_by[0]),
        explode(sequence(lit(0), lit(replicate_by[1] - 1))).alias(replicate_by[0]),
    )


def _search_tile(tile: pa.Table, k: int, skip_own: bool, block_rows: int) -> Columns:
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    vectors = np.zeros((len(tile), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        tile["vector"]
    )

    hits = [np.zeros((3, 0), np.int64)]
    if not is_query.all():
        index = BlockIndex(ids[~is_query], vectors[~is_query], block_rows)
        query_rows = np.flatnonzero(is_query)
        for offset in range(0, len(query_rows), _QUERIES_PER_BATCH):
            rows = query_rows[offset : offset + _QUERIES_PER_BATCH]
            query_idx, vec_id, score = index.search(
                vectors[rows], k, ids[rows] if skip_own else None
            )
            hits.append(np.stack((rows[query_idx], vec_id, score)))
    row, vec_id, score = np.concatenate(hits, axis=1)
    return {
        "query_id": ids[row],
        "draw": tile["draw"].take(row),
        "vec_id": vec_id,
        "score": score,
    }


class BlockIndex:
    """Block-max index of documents sorted by id. ``blocks_scored`` counts scored query-block pairs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        self.ids, self.block_rows = ids, block_rows
        self.forward = vectors.astype(np.float64)
        starts = np.arange(0, len(ids), block_rows)
        self.maxima = np.maximum.reduceat(self.forward, starts)
        self.minima = np.minimum.reduceat(self.forward, starts)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each query's top ``k`` hits as three rows: query index, document id and score."""
        abs_bounds = (
            np.maximum(self.maxima, -self.minima).max(axis=0) @ np.abs(queries).T
        )
        # Partial sums below 2**53 are exact in float64. Above that, pad the bounds for rounding error.
        is_exact = abs_bounds.max() < 2**53
        upper_bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        upper_bounds += 0 if is_exact else abs_bounds[:, None] * 1e-9
        weights = queries.astype(np.float64 if is_exact else np.int64)
        order = np.argsort(-upper_bounds, axis=1)

        top_hits = np.zeros((3, 0), np.int64)
        thresholds = np.full(len(queries), _NO_SCORE)
        n_visited, round_size = 0, 1
        while n_visited < order.shape[1]:
            blocks = order[:, n_visited : n_visited + round_size]
            query_idx, block_pos = np.nonzero(
                np.take_along_axis(upper_bounds, blocks, 1) >= thresholds[:, None]
            )
            if not len(query_idx):
                break
            candidates = self._score(
                weights, query_idx, blocks[query_idx, block_pos], thresholds
            )
            if exclude_ids is not None:
                candidates = candidates[:, candidates[1] != exclude_ids[candidates[0]]]
            top_hits = _keep_top_k(
                np.concatenate((top_hits, candidates), axis=1), k, thresholds
            )
            n_visited = n_visited + round_size
            round_size = min(2 * round_size, _MAX_BLOCKS_PER_ROUND)
        return top_hits

    def _score(
        self,
        weights: np.ndarray,
        query_idx: np.ndarray,
        block_idx: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Score each block once for all its queries, keeping hits that meet the query's threshold."""
        self.blocks_scored += len(block_idx)
        order = np.argsort(block_idx)
        query_idx = query_idx[order]
        first_row = block_idx[order] * self.block_rows
        scores = np.full((len(query_idx), self.block_rows), _NO_SCORE - 1)
        boundaries = [*np.flatnonzero(changes(first_row)).tolist(), len(query_idx)]
        for start, stop in zip(boundaries, boundaries[1:]):
            rows = self.forward[first_row[start] :][: self.block_rows]
            rows = rows.astype(weights.dtype, copy=False)
            scores[start:stop, : len(rows)] = weights[query_idx[start:stop]] @ rows.T
        pair_idx, row = np.nonzero(scores >= thresholds[query_idx, None])
        return np.stack(
            (
                query_idx[pair_idx],
                self.ids[first_row[pair_idx] + row],
                scores[pair_idx, row],
            )
        )


def _keep_top_k(hits: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Return each query's top ``k`` hits, updating ``thresholds`` in place with any k-th scores."""
    query_idx, vec_id, score = hits
    hits = hits[:, np.lexsort((vec_id, -score, query_idx))]
    counts = np.bincount(query_idx, minlength=len(thresholds))
    rank = concat_ranges(0, counts)
    thresholds[counts_to_group_indices(counts)[rank == k - 1]] = hits[2, rank == k - 1]
    return hits[:, rank < k]
