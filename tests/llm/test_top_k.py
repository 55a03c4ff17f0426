import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricetide.llm.top_k import BlockIndex, quantize_vector, top_k_search
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns
from tests.support.rows import collect_sorted, create_df

VECTORS_SCHEMA = "vec_id long, vector array<int>"


@pytest.mark.parametrize("largest", [1, 1000, 2**29])
def test_search_matches_brute_force_across_shards_and_ties(spark, largest):
    rng = random.Random(largest)
    corpus = [
        (
            n * 3 - 50,
            [rng.choice([-largest, largest - 1, largest]) for _ in range(5 + n % 2)],
        )
        for n in range(400)
    ]
    queries = dict(corpus[::4]) | {10_000: [0], 10_001: []}
    result_df = top_k_search(
        create_df(spark, VECTORS_SCHEMA, queries.items()),
        create_df(spark, VECTORS_SCHEMA, corpus),
        k=7,
        block_rows=4,
        components_per_task=1500,
    )
    assert collect_sorted(result_df) == brute_force.top_k(queries, corpus, 7)


def test_prunes_most_blocks_when_adjacent_documents_share_terms():
    rng = np.random.default_rng(1)
    vectors = np.kron(np.eye(50, dtype=int), np.ones((40, 4), int)) * rng.integers(
        1, 99, (2000, 200)
    )
    index = BlockIndex(np.arange(2000), vectors, block_rows=8)
    query_indices, _, scores = index.search(vectors[::100], 10)
    expected = -np.sort(-vectors[::100] @ vectors.T)[:, :10]
    assert (scores.reshape(20, 10) == expected).all() and (
        np.diff(query_indices) >= 0
    ).all()
    assert index.blocks_scored < 0.05 * 20 * 250


def test_ignores_invalid_vectors_and_handles_duplicate_ids(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (3, None),
    ]
    rows += [
        (4 + n, [1.0, invalid])
        for n, invalid in enumerate([None, math.nan, -math.inf, 1e30])
    ]
    vectors_df = with_clashing_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows), "score", "shard"
    )
    vectors_df = vectors_df.withColumn(
        "vector", quantize_vector(col("embedding"), 1024)
    )
    score = 512 * 1024 - 1024
    expected = [(1, 1, 2, score), (1, 2, 2, score), (2, 1, 1, score)]
    assert collect_sorted(top_k_search(vectors_df, vectors_df, 10)) == expected


def test_handles_empty_inputs_and_self_match(spark):
    single_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert (
        top_k_search(single_df, empty_df, 3).isEmpty()
        and top_k_search(empty_df, single_df, 3).isEmpty()
    )
    assert collect_sorted(top_k_search(single_df, single_df, 3, skip_own=False)) == [
        (1, 1, 1, 1)
    ]
