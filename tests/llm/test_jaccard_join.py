import time
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from pricetide.llm import jaccard_join, signature_tree
from pricetide.llm.arrays import counts_to_offsets
from pricetide.llm.jaccard_join import JaccardJoin
from tests.llm.brute_force import (
    connected_components,
    jaccard_components,
    build_shingles,
)
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    preserves_clashing_columns,
    generate_words,
    with_clashing_columns,
)
from tests.support.rows import collect_sorted, create_df


def groups(sets: list[set], threshold: Fraction, sides=None) -> dict[int, int]:
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    offsets = counts_to_offsets(list(map(len, sets)))
    return dict(
        enumerate(
            signature_tree.cluster_similar_sets(tokens, offsets, threshold, sides)
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 12), min_size=1), st.booleans()),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_dual_tree_traversal_matches_brute_force(members, threshold):
    sets = [token_set for token_set, _ in members]
    sides = np.array([side for _, side in members])
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert groups(sets, threshold) == connected_components(range(len(sets)), edges)
    cross_edges = [(a, b) for a, b in edges if sides[a] != sides[b]]
    assert groups(sets, threshold, sides) == connected_components(
        range(len(sets)), cross_edges
    )


def test_dissimilar_subtrees_are_pruned_early(monkeypatch):
    pair_counts = []
    original_may_reach = signature_tree._may_reach

    def spy_may_reach(left, right, pairs, threshold):
        pair_counts.append(pairs.shape[1])
        return original_may_reach(left, right, pairs, threshold)

    monkeypatch.setattr(signature_tree, "_may_reach", spy_may_reach)
    sets = [set(range(n // 2 * 20, n // 2 * 20 + 20)) for n in range(1000)]
    assert groups(sets, Fraction(9, 10)) == {n: n - n % 2 for n in range(1000)}
    assert sum(pair_counts) < 0.02 * 1000 * 999 / 2


def make_near_duplicate_texts() -> list[str | None]:
    """Build varied near-duplicates, a chain, boilerplate, pairs at both thresholds and edge cases."""
    base = generate_words(1, 150)
    boilerplate = generate_words(2, 80)
    texts = [apply_random_edits(base, seed, seed % 3) for seed in range(90)]
    texts += [apply_random_edits(base, seed, 2 + seed % 5) for seed in range(100, 150)]
    texts += [
        apply_random_edits(
            generate_words(seed // 3, 20 + seed // 3 * 9), seed, seed % 3
        )
        for seed in range(30, 90)
    ]
    texts += [generate_words(3, 400)[start : start + 100] for start in range(0, 120, 4)]
    texts += [boilerplate + generate_words(seed, seed % 30) for seed in range(200, 240)]
    texts += [
        generate_words(seed, 99)[:count]
        for seed, counts in ((4, (12, 11)), (5, (14, 12)))
        for count in counts
    ]
    edge_cases = ["A b", "a\n\tB ", "a b c", "É", "é", "", "", " ", None, None]
    return [" ".join(words) for words in texts] + edge_cases


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9, slice_weight=6000, counter_bits=8), JaccardJoin(5, 0.8)],
    ids=["many slices", "one slice per branch"],
)
def test_components_match_brute_force(spark, join):
    texts = make_near_duplicate_texts()
    sets = {n: build_shingles(text, join.shingle_words) for n, text in enumerate(texts)}
    expected = jaccard_components(sets, join.threshold)
    assert collect_sorted(join.groups(make_documents(spark, texts))) == [
        (n, len(sets[n]), expected[n]) for n in sets
    ]


def test_link_counts_match_brute_force(spark):
    sets = [build_shingles(text, 5) for text in make_near_duplicate_texts()]
    expected = [
        (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in sets) - 1
            if left
            else 0
        )
        for left in sets
    ]
    counts_df = JaccardJoin(slice_weight=12_000).link_counts(
        make_documents(spark, make_near_duplicate_texts())
    )
    assert collect_sorted(counts_df) == list(enumerate(expected))


def make_quotation_texts(num_passages: int) -> list[str]:
    """Build synthetic passages and longer texts quoting them, paired by one shared phrase."""
    texts = []
    for passage_id in range(num_passages):
        passage = [f"passage-{passage_id}-word-{n}" for n in range(12)]
        texts.append(passage)
        for other_id in set(range(num_passages)) - {passage_id}:
            phrase = [
                f"phrase-{min(passage_id, other_id)}-{max(passage_id, other_id)}-word-{n}"
                for n in range(5)
            ]
            texts.append(
                passage
                + generate_words(passage_id * num_passages + other_id, 200)
                + phrase
            )
    return [" ".join(words) for words in texts]


def test_single_shared_phrase_does_not_replicate_sets_across_branches(
    spark, monkeypatch
):
    replicated_count = spark.sparkContext.accumulator(0)
    original_spanning_links = jaccard_join._spanning_links

    def spy_spanning_links(threshold, tile):
        replicated_count.add(0 if tile.sides is None else len(tile.ids))
        return original_spanning_links(threshold, tile)

    monkeypatch.setattr(jaccard_join, "_spanning_links", spy_spanning_links)
    # With this few quotations, each passage is rare enough to stay in the prefixes.
    texts = make_quotation_texts(6)
    deduplicated_df = JaccardJoin(5, 0.8).keep_one_per_group(
        make_documents(spark, [*texts, f"{texts[1]} more"])
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (n,) for n in range(len(texts))
    ]
    assert replicated_count.value == 0


def test_cluster_just_below_threshold_is_compared_in_batches_without_losing_links(
    spark, monkeypatch
):
    batch_sizes = []
    original_compare_tiles = jaccard_join._compare_tiles

    def spy_compare_tiles(compare, endpoints_df, slices):
        batch_sizes.append(endpoints_df.count())
        return original_compare_tiles(compare, endpoints_df, slices)

    monkeypatch.setattr(jaccard_join, "_compare_tiles", spy_compare_tiles)
    texts = [
        " ".join(apply_random_edits(generate_words(1, 200), seed // 2, 4))
        for seed in range(120)
    ]
    join = JaccardJoin(3, 0.9, slice_weight=4000, wave_bytes=1)
    sets = {n: build_shingles(text, 3) for n, text in enumerate(texts)}
    actual = collect_sorted(
        join.groups(make_documents(spark, texts)), "doc_id", "component_id"
    )
    assert dict(actual) == jaccard_components(sets, join.threshold)
    assert max(batch_sizes) < sum(batch_sizes) / 2


def test_shuffle_files_are_cleaned_up_eagerly(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    docs_df = make_documents(spark, make_quotation_texts(3) * 2)
    initial_files = list_shuffle_files()
    linked_df = JaccardJoin(3, 0.9).linked(docs_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    # The session is left unchanged, so other queries keep their shuffle files.
    sizes_df = linked_df.groupBy("component_id").count()
    assert [row["count"] for row in sizes_df.collect()] == [2] * 9
    assert list_shuffle_files() - initial_files


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        (9, long_text),
        (4, f"{long_text} more"),
        (5, "twice"),
        (5, "twice"),
        (6, "other"),
        (7, None),
    ]
    rows += [(None, "other"), (8, "")]
    docs_df = with_clashing_columns(create_df(spark, "doc_id int, text string", rows))
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        4,
        5,
        6,
        7,
        8,
    ]
    assert deduplicated_df.columns == docs_df.columns and preserves_clashing_columns(
        deduplicated_df
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
