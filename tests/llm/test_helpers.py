"""Tests for helpers shared by multiple operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit

from pricetide.llm import batches
from pricetide.llm.arrays import union_components
from pricetide.llm.bloom import BlockedBloomFilter
from pricetide.llm.components import label_components_by_min_node
from pricetide.llm.numbering import with_shuffled_row_number
from pricetide.llm.words import SpanHasher, Words
from tests.llm import brute_force
from tests.support.rows import collect_sorted, create_df

TEXTS = st.lists(st.none() | st.text("ab\0é \n\t\x1c\u00a0", max_size=120), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_split_per_text_and_hash_without_collisions(texts):
    texts = [*texts, "x" * 31, "x" * 32, "x" * 33 + " " + "x" * 33]
    words = Words(pa.array(["left out", *texts], pa.string())[1:])
    tokens = [
        words.raw[start:stop].decode() for start, stop in zip(words.start, words.stop)
    ]
    tokens_by_text = [
        tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_by_text == [brute_force.split_words(text) for text in texts]
    assert (
        len({*zip(tokens, words.hashes())}) == len({*tokens}) == len({*words.hashes()})
    )


def test_span_hash_is_position_independent():
    hasher = SpanHasher(Words(pa.array(["a b c b a b c"])).hashes())
    first_hash, reversed_hash, repeated_hash = hasher(
        np.array([0, 2, 4]), np.array([3, 5, 7])
    )
    assert first_hash == repeated_hash != reversed_hash


def test_slices_cover_all_values_and_stay_near_target_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    values = pa.array(["abcd"] * 6 + [None, "x" * 99, ""])
    chunks = [values[batch_slice].to_pylist() for batch_slice in batches.slices(values)]
    assert sum(chunks, []) == values.to_pylist() and max(map(len, chunks)) <= 3


def test_union_find_and_distributed_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    expected = brute_force.connected_components(range(200), edges)
    roots = np.arange(200)
    union_components(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == expected
    actual = dict(
        collect_sorted(
            label_components_by_min_node(create_df(spark, "a long, b long", edges))
        )
    )
    assert actual == {node: expected[node] for edge in edges for node in edge}


@pytest.mark.parametrize(("max_bytes", "most_hits"), [(1 << 20, 2300), (64, 20_000)])
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bytes, most_hits
):
    bloom = BlockedBloomFilter(spark.range(0, 20_000, 10), ["id"], max_bytes=max_bytes)
    candidate_ids, absent_ids = (
        {row.id for row in df.collect()} for df in bloom.split(spark.range(20_000))
    )
    assert (
        candidate_ids >= set(range(0, 20_000, 10)) and len(candidate_ids) <= most_hits
    )
    assert (
        candidate_ids | absent_ids == set(range(20_000))
        and not candidate_ids & absent_ids
    )
    assert bloom.blocks.count() * 64 <= max_bytes


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    def collect_row_numbers(session) -> list[tuple]:
        df = session.range(900).withColumn("group", least(col("id") % 9, lit(2)))
        return collect_sorted(
            with_shuffled_row_number(df, "group", ["id"], "n"), "group", "n", "id"
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 1)
    actual = collect_row_numbers(spark)
    assert actual == collect_row_numbers(other_session)
    assert [n for _, n, _ in actual] == [*range(100), *range(100), *range(700)]
