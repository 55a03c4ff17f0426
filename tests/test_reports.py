"""Edge-case tests for reports, using inputs small enough to verify by hand."""

import itertools
import math
import re
from datetime import timedelta
from decimal import Decimal

from pytest import approx

from pricetide.operators.conversion import with_converted_price
from pricetide.reports import (
    conversion_routes,
    feed_quality,
    name_clusters,
    price_history,
    price_list,
    rate_checks,
    rate_history,
    response_quality,
    valuation,
)
from pricetide.schemas import CURRENCIES, PRICES, RATE_RESPONSES
from pricetide.sources.changes import build_price_versions
from tests.support import by_hand
from tests.support.rows import (
    BASE_TIME,
    timestamp_at,
    make_change_record,
    collect_sorted,
    create_df,
    make_rates_df,
    read_table,
    records,
    make_rate_response,
    stored_price,
    uid,
)


def day(offset: int):
    return BASE_TIME.date() + timedelta(days=offset)


def make_rate_responses_df(spark, *quotes):
    """Build rate responses with sequential IDs from ``(base, hours, rates)`` tuples."""
    return create_df(
        spark,
        RATE_RESPONSES,
        [make_rate_response(n, *quote) for n, quote in enumerate(quotes)],
    )


def versions(spark, stored_rows, changes):
    return build_price_versions(
        create_df(spark, PRICES, stored_rows), records(spark, {"a": changes})
    )


def test_duplicates_are_distinguished_from_conflicts_and_traced_to_source_file(spark):
    empty_item = make_change_record(1, 1, item="")
    null_item = make_change_record(1, 1, item=None)
    empty_price = make_change_record(1, 1, price="")
    records_df = records(
        spark,
        {
            "a": [empty_item, null_item],
            "b": [null_item, null_item, empty_price, make_change_record(2, 1)],
            "c": [null_item],
        },
    )
    assert collect_sorted(feed_quality.find_duplicate_keys(records_df)) == [
        ("a", uid(1), 2, 1, 1, 2),
        ("b", uid(1), 3, 2, 3, 5),
    ]
    assert collect_sorted(feed_quality.compute_file_overlap(records_df)) == [
        ("b", "a", 2, 0.5),
        ("c", "a", 1, 1.0),
    ]


def test_currency_pair_is_stale_only_after_72_hours(spark):
    responses_df = make_rate_responses_df(
        spark, ("A", 0, {"X": 1}), ("A", -0.5, {"Y": 1}), ("B", 72, "broken")
    )
    items_df = create_df(spark, PRICES, [stored_price(1, currency="A")])
    stale_df = response_quality.find_stale_pairs(
        responses_df, make_rates_df(spark, ("B", "X", "1")), items_df
    )
    assert collect_sorted(stale_df) == [
        ("A", "Y", timestamp_at(-0.5), 72, False, 1),
        ("B", "X", None, None, True, 0),
    ]


def test_spike_must_differ_from_both_neighbours_by_more_than_2x(spark, hot_keys):
    rates = [9, 1, 2, 1, "2.000000000000000000001", 1, 1, "0.49", 1, 9]
    responses_df = make_rate_responses_df(
        spark, *(("A", 0, {"B": rate}) for rate in rates)
    )
    assert collect_sorted(rate_checks.find_spikes(responses_df), "response_id") == [
        (4,),
        (7,),
    ]


def test_cross_rate_checks_identify_inconsistent_quote(spark):
    values = dict(zip("ABCDEF", (1, 2, 4, 5, 8, 10)))
    rate_matrix = [
        (
            base,
            0,
            {target: values[base] / values[target] for target in values} | {"Z": 7},
        )
        for base in values
    ]
    responses_df = make_rate_responses_df(
        spark,
        ("C", -1, {"D": 99}),
        *rate_matrix,
        ("A", 1, {"B": 0.6}),
        ("Y", 0, {"X": 1}),
    )
    inconsistent_rate = Decimal("0.6")
    assert collect_sorted(rate_checks.find_inverse_mismatches(responses_df)) == [
        (1, "A", "B", inconsistent_rate, 2, approx(1.2)),
    ]
    mismatches_df = rate_checks.find_triangle_mismatches(responses_df).where(
        "target_currency != 'Z'"
    )
    assert collect_sorted(mismatches_df) == [
        (1, "A", "B", inconsistent_rate, approx(0.5), 4)
    ]


def test_closing_rates_are_forward_filled_on_days_without_quotes(spark):
    responses_df = make_rate_responses_df(
        spark, ("A", 1, {"NOK": 9}), ("A", 23, {"NOK": 1}), ("A", 7 * 24, {"NOK": 2})
    )
    rows = collect_sorted(rate_history.compute_volatility(responses_df))
    assert rows[:2] == [
        ("A", day(0), 1, False, None, None),
        ("A", day(1), 1, True, 0, None),
    ]
    log_return = math.log(2)
    assert rows[7:] == [
        ("A", day(7), 2, False, approx(log_return), approx(log_return / math.sqrt(7)))
    ]


def test_correlation_is_null_for_constant_returns(spark):
    series = {"A": (1, 2, 1, 4), "B": (4, 2, 4, 1), "C": (3, 3, 3, 3), "D": (1, 2, 5)}
    quotes = [
        (code, 24 * offset, {"NOK": rate})
        for code, rates in series.items()
        for offset, rate in enumerate(rates)
    ]
    daily_medians_df = rate_history.compute_daily_medians(
        make_rate_responses_df(spark, *quotes)
    )
    assert collect_sorted(
        rate_history.compute_return_correlations(daily_medians_df)
    ) == [
        ("A", "B", 3, approx(-1)),
        ("A", "C", 3, None),
        ("B", "C", 3, None),
    ]


def test_store_daily_bars_overwrites_only_affected_days(spark, warehouse):
    rate_history.store_daily_bars(
        warehouse,
        make_rate_responses_df(spark, ("A", 0, {"B": 1}), ("A", 24, {"C": 2})),
    )
    updates_df = make_rate_responses_df(
        spark, *(("A", 30, {"B": rate}) for rate in (4, 6, 3, 5))
    )
    assert collect_sorted(rate_history.store_daily_bars(warehouse, updates_df)) == [
        ("A", "B", day(0), 1, 1, 1, 1, 1),
        ("A", "B", day(1), 4, 6, 3, 5, 4),
    ]


def test_missing_rates_are_reported_with_reason(spark):
    codes = ["EUR", " eur ", "EUR\t", "SEK", "ſek"]
    items_df = create_df(
        spark, PRICES, [stored_price(n, currency=code) for n, code in enumerate(codes)]
    )
    currencies_df = create_df(
        spark, CURRENCIES, [("EUR", "Euro", None), ("SEK", "Krona", None)]
    )
    rates_df = make_rates_df(spark, ("EUR", "NOK", "11"), ("NOK", "SEK", "1"))
    assert collect_sorted(
        price_list.find_missing_rates(items_df, rates_df, currencies_df)
    ) == [
        (" eur ", 1, "misspelt", "EUR"),
        ("EUR\t", 1, "unknown", None),
        ("SEK", 1, "no_rate", None),
        ("ſek", 1, "unknown", None),
    ]


def test_rollup_of_empty_price_list_includes_grand_total(spark):
    converted_df = with_converted_price(
        create_df(spark, PRICES, []), make_rates_df(spark)
    )
    assert collect_sorted(price_list.compute_value_rollup(converted_df)) == [
        ("all", None, None, 0, 0, None, None, None)
    ]


def test_stored_row_wins_ties_and_price_jumps_require_same_currency(spark):
    updates = [
        (0, "99", "EUR"),
        (1, "1e1", "EUR"),
        (2, "20", "EUR"),
        (3, "90", "SEK"),
        (4, "0", "SEK"),
    ]
    changes = [
        make_change_record(1, hour, price=price, currency=code)
        for hour, price, code in updates
    ]
    versions_df = versions(
        spark, [stored_price(1)], [*changes, make_change_record(1, 5, currency="SEK")]
    )
    periods = collect_sorted(
        price_history.build_validity_periods(versions_df),
        "period_no",
        "price",
        "valid_to",
    )
    assert periods == [
        (1, 10, timestamp_at(2)),
        (2, 20, timestamp_at(3)),
        (3, 90, timestamp_at(4)),
        (4, 0, timestamp_at(5)),
        (5, 10, None),
    ]
    jumps = collect_sorted(
        price_history.find_price_jumps(versions_df),
        "old_price",
        "new_price",
        "direction",
    )
    assert jumps == [(10, 20, "up"), (90, 0, "down")]


def test_chained_index_includes_unchanged_items_and_drops_items_leaving_currency(spark):
    hours_per_week = 7 * 24
    changes = [
        make_change_record(1, 0, price="40"),
        make_change_record(3, 1, currency="SEK"),
        make_change_record(4, 2),
        make_change_record(2, 2 * hours_per_week, price="-1"),
        make_change_record(4, 2 * hours_per_week, price="90"),
    ]
    index_df = price_history.compute_chained_index(
        versions(spark, [stored_price(n, -1) for n in (1, 2, 3)], changes)
    )
    assert collect_sorted(index_df) == [
        ("EUR", day(0), 2, approx(2), approx(200)),
        ("EUR", day(14), 2, approx(3), approx(600)),
        ("SEK", day(14), 1, 1, 100),
    ]


def test_daily_values_use_as_of_price_currency_and_rate(spark):
    changes = [
        make_change_record(1, 23, price="7"),
        make_change_record(2, 24),
        make_change_record(1, 50, currency="SEK"),
    ]
    responses_df = make_rate_responses_df(
        spark, ("EUR", -30, "broken"), ("EUR", 5, {"NOK": 2}), ("EUR", 80, "broken")
    )
    daily_values_df = valuation.compute_daily_values(
        versions(spark, [stored_price(1, -999)], changes), responses_df
    )
    assert collect_sorted(daily_values_df) == [
        (day(-2), "EUR", 1, 10, None, None),
        (day(0), "EUR", 1, 7, 2, 14),
        (day(3), "EUR", 1, 10, 2, 20),
        (day(3), "SEK", 1, 10, None, None),
    ]


def test_conversion_uses_shortest_route_and_breaks_ties_by_smallest_code(spark):
    rates_df = make_rates_df(
        spark,
        *[
            ("B", "NOK", "2"),
            ("NOK", "B", "9"),
            ("NOK", "A", "0.25"),
            ("A", "NOK", "0"),
        ],
        *[
            ("C", "B", "5"),
            ("C", "A", "3"),
            ("C", "D", "2"),
            ("X", "Y", "1"),
            ("NOK", "NOK", "7"),
        ],
    )
    codes = ["NOK", "A", "B", "D", "X"]
    items_df = create_df(
        spark, PRICES, [stored_price(n, currency=code) for n, code in enumerate(codes)]
    )
    assert [
        row[2:]
        for row in collect_sorted(
            conversion_routes.convert_prices_by_route(items_df, rates_df)
        )
    ] == [
        (0, "NOK", 10),
        (1, "A>NOK", 40),
        (1, "B>NOK", 20),
        (3, "D>C>A>NOK", 60),
        (None, None, None),
    ]


def test_name_clusters_match_brute_force_pairwise_comparison(spark, data_dir):
    edge_case_names = [
        "",
        " ",
        "a",
        "Lamp\t\n POST ",
        "lamp\xa0post",
        "lamp  posts",
        "İş",
        "i̇ş",
        "ΟΔΟΣ",
        "οδοσx",
    ]
    items = read_table(data_dir, "item_prices") + [
        stored_price(n, item=name) for n, name in enumerate(edge_case_names)
    ]
    names_by_id = {
        row["id"]: re.sub(r"\s+", " ", row["item"].lower(), flags=re.ASCII).strip(" ")
        for row in items
    }
    distinct_names = sorted(set(names_by_id.values()))
    edges = [
        pair
        for pair in itertools.combinations(distinct_names, 2)
        if by_hand.is_one_edit_apart(*pair)
    ]
    expected = []
    for cluster in by_hand.components(distinct_names, edges):
        ids = [item_id for item_id, name in names_by_id.items() if name in cluster]
        expected += [(item_id, min(ids), len(ids), len(cluster)) for item_id in ids]
    assert collect_sorted(
        name_clusters.cluster_names(create_df(spark, PRICES, items))
    ) == sorted(expected)
