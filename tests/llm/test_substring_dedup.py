import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.arrays import changes, mix64
from pricetide.llm.recompression import find_anchors
from pricetide.llm.substring_dedup import ADDED_COLUMNS, remove_duplicate_substrings
from tests.llm.brute_force import remove_duplicate_windows, split_words
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    preserves_clashing_columns,
    generate_words,
    with_clashing_columns,
)
from tests.support.rows import create_df


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(1, 4), max_size=50), min_size=4, max_size=4),
    st.integers(1, 40),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(parts, window):
    prefix, shared, gap, suffix = parts
    words = prefix + shared + gap + shared + suffix
    starts = np.arange(max(0, len(words) - window + 1))
    low, high = find_anchors(mix64(np.array(words, np.uint64)), starts, window)
    anchors_by_window = {}
    for start, *anchor_span in zip(starts, low - starts, high - starts):
        assert 0 <= anchor_span[0] < anchor_span[1] <= window
        assert (
            anchors_by_window.setdefault(
                tuple(words[start : start + window]), anchor_span
            )
            == anchor_span
        )


def test_anchors_are_sparse_and_long_enough_to_be_selective():
    low, high = find_anchors(
        mix64(np.arange(1, 50_035, dtype=np.uint64)), np.arange(50_000), 35
    )
    assert changes(low, high).mean() < 0.1 and np.quantile(high - low, 0.01) >= 7


@pytest.mark.parametrize(("window", "partitions"), [(35, 1), (35, 7), (4, 3)])
def test_substring_deduplication_matches_brute_force(spark, window, partitions):
    rng = random.Random(1)
    passage = generate_words(1, 90)
    base = generate_words(2, 300)
    texts = [
        base,
        base,
        generate_words(3, 34),
        generate_words(3, 34),
        ["ha"] * 35,
        ["ho"] * 36,
        ["a", "b", "c"] * 30,
    ]
    texts += [apply_random_edits(base, seed, seed % 9) for seed in range(20)]
    texts += [generate_words(seed, 200, vocabulary=2) for seed in range(5)]
    for seed in range(100, 220):
        start = rng.randrange(55)
        excerpt = passage[start : start + rng.randrange(30, 40)]
        texts.append(
            generate_words(seed, seed % 50)
            + excerpt
            + generate_words(-seed * 7, seed % 7)
        )
    for seed in range(300, 340):
        texts += [
            generate_words(seed * n, seed % 40)
            + generate_words(seed, 34 + seed % 3)
            + [str(n)]
            for n in (5, 7)
        ]
    texts = [rng.choice([" ", "\n", "\t "]).join(words) for words in texts]

    actual = (
        remove_duplicate_substrings(make_documents(spark, texts, partitions), window)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_words(row.text) for row in actual] == remove_duplicate_windows(
        texts, window
    )
    for row, text in zip(actual, texts):
        assert (
            row.n_words
            == len(split_words(text))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed == sum(stop - start for start, stop in row.removed_spans)
        assert row.n_removed or row.text == text


def test_handles_edge_case_rows_and_preserves_whitespace_in_remaining_text(spark):
    long_text = " ".join(map(str, range(300_000)))
    cases = [
        (None, " keep\n x y z\nthis ", " keep\n this "),
        (None, "tail  x y z\n", "tail"),
        (1, "p q r", ""),
        (1, "p q r", ""),
        (1, "not at all repeated", "not at all repeated"),
        (2, f"{long_text} x y z é", f"{long_text} é"),
        (3, " \n", " \n"),
        (4, "", ""),
        (5, None, None),
    ]
    docs_df = create_df(spark, "doc_id long, text string, expected string", cases)
    deduplicated_df = remove_duplicate_substrings(
        with_clashing_columns(docs_df, *ADDED_COLUMNS), 3
    )
    assert [row.text == row.expected for row in deduplicated_df.collect()] == [
        True
    ] * len(cases)
    assert preserves_clashing_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, []), 35).isEmpty()
