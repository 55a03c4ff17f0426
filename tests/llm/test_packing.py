import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import packing
from pricetide.llm.corpus import resolve_vocabulary_path
from pricetide.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from tests.llm.brute_force import encode_document
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.llm.test_byte_bpe import TEXT_FRAGMENTS
from tests.support.rows import create_df, sort_rows

LENGTHS_SCHEMA = "doc_id long, start long, length long"


def pieces_of(docs_df, max_tokens):
    return packing.tokenize_into_pieces(
        docs_df, resolve_vocabulary_path("word_bpe_49k.json"), max_tokens, end_id=1
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**10), max_size=12
    )
)
def test_cutting_stock_meets_exact_demand_within_capacity(demand):
    packed_counts = Counter()
    for pattern, count in solve_cutting_stock(demand, 24).items():
        assert sum(pattern) <= 24
        for size in pattern:
            packed_counts[size] += count
    assert packed_counts == demand


def test_column_generation_finds_optimum_missed_by_first_fit():
    # First-fit decreasing uses 11/9 of the optimal bin count on this input (Johnson, 1973).
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    _, usage = solve_lp_relaxation(
        np.array([*demand]), np.array([*demand.values()]), 100, 0, 50
    )
    assert usage.sum() == pytest.approx(9000, abs=0.01)
    assert sum(solve_cutting_stock(demand, 100).values()) == 9000


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n))) for n in range(120)]
    rows += [
        (200, None),
        (201, "again"),
        (201, "again"),
        (None, "no id"),
        (202, "long " * 3000),
    ]
    rows += [(203, "a " * 63), (204, "ΟΔΟΣ J\u030c İ")]
    pieces_df = pieces_of(
        with_clashing_columns(
            create_df(spark, "doc_id long, text string", rows), "ids"
        ),
        64,
    )
    packed_df = packing.join_token_ids(
        packing.pack_pieces(packing.to_piece_metadata(pieces_df), 64), pieces_df
    ).checkpoint()
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in packing.build_sequences(packed_df, 64, 7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences))) and {
        *map(len, sequences.values())
    } == {64}

    actual, end_offsets = [], Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
        actual.append(
            (
                row.doc_id,
                row.start,
                row.doc_tokens,
                sequences[row.sequence_id][row.offset :][: row.length],
            )
        )
    assert all(
        set(ids[end_offsets[sequence_id] :]) <= {7}
        for sequence_id, ids in sequences.items()
    )
    tokenized = [(doc_id, encode_document(text)) for doc_id, text in rows]
    expected = [
        (doc_id, n, len(ids), ids[n : n + 64])
        for doc_id, ids in tokenized
        for n in range(0, len(ids), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_padding_stays_low_with_skewed_piece_lengths(spark):
    rng = random.Random(3)
    lengths = [
        700 if n % 3 == 0 else math.ceil(rng.lognormvariate(6, 1) % 2048)
        for n in range(6000)
    ]
    pieces_df = create_df(
        spark, LENGTHS_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    packed_df = packing.pack_pieces(
        with_clashing_columns(pieces_df, "offset", "sequence_id"), 2048
    )
    totals = [
        total for _, total in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(totals) <= 2048 and sum(totals) == sum(lengths) > 0.99 * 2048 * len(
        totals
    )
    assert preserves_clashing_columns(packed_df)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_pieces(
        pieces_of(make_documents(spark, []), 2048), 2048
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_df(spark, LENGTHS_SCHEMA, [(1, 0, n) for n in (None, 0, 5, 9)]), 8
        )
