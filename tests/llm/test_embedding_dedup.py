import math

import numpy as np
import pytest

from pricetide.llm.embedding_dedup import ProjectionPasses, find_near_duplicate_vectors
from tests.llm.brute_force import cosine_links
from tests.llm.corpora import with_clashing_columns
from tests.support.rows import collect_sorted, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> list[float]:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (unit @ orthogonal)
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def test_counts_each_link_once_when_cluster_exceeds_window(spark):
    rng = np.random.default_rng(1)
    centroid, *bases = rng.normal(size=(80, 24))
    vectors = [
        rotate_to_cosine(centroid, rng.uniform(0.985, 1), rng) for _ in range(200)
    ]
    vectors += [centroid.tolist()] * 30
    vectors += [
        rotate_to_cosine(base, cosine, rng)
        for base in bases
        for cosine in (1, 0.9801, 0.9799)
    ]
    rows = [(1000 - n, vector, n % 10 // 9) for n, vector in enumerate(vectors)]
    result_df = find_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, rows), 0.98, 4, 1 - 1e-7, slice_rows=50
    )
    expected = cosine_links(rows, 0.98)
    assert collect_sorted(result_df) == sorted(
        (vec_id, *stats, vec_id == stats[1]) for vec_id, stats in expected.items()
    )


def test_recall_at_similarity_threshold_on_large_input(spark):
    rng = np.random.default_rng(2)
    bases = rng.normal(size=(2000, 64))
    vectors = [
        rotate_to_cosine(base, cosine, rng) for base in bases for cosine in (1, 0.98001)
    ]
    result_df = find_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, [(n, v, 0) for n, v in enumerate(vectors)]),
        0.98,
    )
    linked_rows = collect_sorted(
        result_df.where("n_links > 0"), "vec_id", "n_links", "component_id"
    )
    assert all(row == (row[0], 1, row[0] - row[0] % 2) for row in linked_rows)
    assert len(linked_rows) >= 0.99 * len(vectors)


def test_links_duplicate_rows_but_not_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (None, [1.0, 2.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(create_df(spark, VECTORS_SCHEMA, rows), "kept", "digest"),
        0.98,
    )
    singletons = [(n, 0, n, True) for n in (None, *range(12), 20, 21, 22)]
    assert collect_sorted(result_df) == [
        *singletons,
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, []), 0.98
    ).isEmpty()


def test_key_bits_and_pass_count_scale_with_input_size():
    small, large = (
        ProjectionPasses.sized_for(num_rows, 0.98, 32, 0.999)
        for num_rows in (10**3, 10**10)
    )
    assert small.shared_bits < large.shared_bits and small.count < large.count < 50
    with pytest.raises(ValueError):
        ProjectionPasses.sized_for(1, 0.98, 32, recall=1)
