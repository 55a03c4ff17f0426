"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from pricetide.operators.quantiles import approx_quantiles
from pricetide.reports import feed_sketches, price_list
from pricetide.schemas import PRICE_CHANGES
from tests.support import by_hand
from tests.support.rows import (
    make_change_record,
    make_change_feed_rows,
    collect_sorted,
    create_df,
    read_table,
)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """Return the largest sample feed as a DataFrame and as parsed Python rows.

    Adds two synthetic files: one with only corrupt data and one with an extreme lag.
    """
    lag_outlier = make_change_record(1, 1, updated_at="0001-01-02T00:00:00.000001Z")
    edge_case_rows = make_change_feed_rows(
        {"0": [make_change_record(1, 1, id="?", updated_at="")], "z": [lag_outlier]}
    )
    rows = read_table(str(data_root / "sf0.1"), "price_changes") + edge_case_rows
    parsed_rows = [by_hand.typed(row) | {"file_name": row["file_name"]} for row in rows]
    return create_df(spark, PRICE_CHANGES, rows).repartition(8), parsed_rows


def is_within_rank_tolerance(value, sorted_values: list, probability: float) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= probability * len(sorted_values)
        <= max_rank + tolerance
    )


@pytest.mark.parametrize("in_slices", [False, True])
def test_distinct_ids(request, feed, in_slices):
    if in_slices:
        request.getfixturevalue("hot_keys")
    records_df, parsed_rows = feed
    ids_by_file = defaultdict(list)
    for row in parsed_rows:
        ids_by_file[row["file_name"]].append(row["id"])
    estimates = collect_sorted(feed_sketches.estimate_changed_item_counts(records_df))
    seen_ids = set()
    assert [row[0] for row in estimates] == sorted(ids_by_file)
    for file_name, row_count, file_estimate, cumulative_estimate in estimates:
        ids = set(ids_by_file[file_name]) - {None}
        seen_ids |= ids
        assert row_count == len(ids_by_file[file_name])
        assert file_estimate == pytest.approx(len(ids), rel=0.05)
        assert cumulative_estimate == pytest.approx(len(seen_ids), rel=0.05)


def test_lag_quantiles(feed):
    records_df, parsed_rows = feed
    lags_by_file = defaultdict(list)
    for row in parsed_rows:
        if row["updated_at"] and row["system_timestamp"]:
            lag = row["system_timestamp"] - row["updated_at"]
            lags_by_file[row["file_name"]].append(lag // timedelta(microseconds=1))
    estimates = collect_sorted(feed_sketches.estimate_lag_quantiles(records_df))
    assert [row[0] for row in estimates] == sorted(lags_by_file)
    for file_name, count, *quantiles, max_lag in estimates:
        lags = sorted(lags_by_file[file_name])
        assert (count, max_lag) == (len(lags), lags[-1])
        assert all(
            is_within_rank_tolerance(q, lags, p)
            for q, p in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_frequent_ids(feed):
    records_df, parsed_rows = feed
    exact_counts = Counter(row["id"] for row in parsed_rows if row["id"])
    total = exact_counts.total()
    for min_support in (0.005, 0.0006):
        frequent_items = collect_sorted(
            feed_sketches.find_frequent_ids(records_df, min_support)
        )
        assert {row[0] for row in frequent_items} >= {
            i for i, n in exact_counts.items() if n > min_support * total
        }
        for item_id, estimate, total_rows in frequent_items:
            assert (
                total_rows == total and exact_counts[item_id] >= min_support / 2 * total
            )
            assert abs(estimate - exact_counts[item_id]) <= min_support / 2 * total


def test_price_quantiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    prices_by_currency = defaultdict(list)
    converted_df = price_list.read_priced_items(spark, data_dir).dropna()
    for currency, price in collect_sorted(converted_df, "currency", "price_in_nok"):
        prices_by_currency[currency].append(price)
    estimates = collect_sorted(price_list.approx_nok_price_quantiles(spark, data_dir))
    assert len(estimates) == len(prices_by_currency) * len(price_list.PERCENTILES)
    for currency, percentile, count, price in estimates:
        assert count == len(prices_by_currency[currency])
        assert is_within_rank_tolerance(
            price, prices_by_currency[currency], percentile / 100
        )


def test_quantiles_stay_within_tolerance_when_many_sketches_are_merged(spark):
    probabilities = (0.05, 0.5, 0.99)
    range_df = spark.range(2_000_000, numPartitions=50)
    (quantiles,) = range_df.agg(approx_quantiles(col("id"), probabilities)).first()
    assert all(
        is_within_rank_tolerance(q, range(2_000_000), p)
        for q, p in zip(quantiles, probabilities)
    )
