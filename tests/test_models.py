import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pytest import approx

from pricetide.models import (
    price_anomalies,
    price_suggestion,
    price_tiers,
    rate_fit,
    slow_changes,
)
from pricetide.models.store import ModelStore
from pricetide.reports.price_list import read_priced_items
from pricetide.schemas import MONEY_TYPE, PRICE_CHANGES, RATE_RESPONSES
from pricetide.sources.changes import build_price_versions, parse_valid_changes
from pricetide.sources.dataset import Dataset
from tests.support import by_hand
from tests.support.rows import (
    make_change_record,
    collect_sorted,
    create_df,
    read_table,
    records,
    make_rate_response,
)


def solve_least_squares_values(quotes: dict[tuple[str, str], Decimal]) -> list[tuple]:
    components = by_hand.components(
        [code for pair in quotes for code in pair], list(quotes)
    )
    codes = sorted(
        next((component for component in components if "NOK" in component), ())
    )
    pairs = [pair for pair in quotes if pair[0] in codes]
    if not pairs:
        return []
    design_matrix = [
        [(code == base) - (code == target) for code in codes] for base, target in pairs
    ]
    log_values = np.linalg.lstsq(
        design_matrix, [math.log(quotes[pair]) for pair in pairs]
    )[0]
    values = np.exp(log_values - log_values[codes.index("NOK")])
    quote_counts = Counter(code for pair in pairs for code in pair)
    return [
        (code, approx(value, rel=1e-9), quote_counts[code])
        for code, value in zip(codes, values)
    ]


def test_fitted_rates_match_dense_least_squares_solution(spark, data_dir):
    chain_pairs = [
        ("NOK", "C0"),
        *((f"C{i}", f"C{i + 1}") for i in range(60)),
        ("X", "Y"),
    ]
    responses = read_table(data_dir, "rate_responses")
    responses += [
        make_rate_response(-n, base, 0, {base: 1, target: 1.1}, run=-1)
        for n, (base, target) in enumerate(chain_pairs, 1)
    ]
    responses += [
        make_rate_response(-98, "X", 0, {"Y": 2}, run=-2),
        make_rate_response(-99, "X", 0, {"NOK": 1}, run=-3),
    ]
    quotes_by_run = defaultdict(dict)
    for response in sorted(
        responses, key=lambda r: (r["fetched_at"], r["response_id"])
    ):
        base = response["base_currency"]
        quotes = by_hand.extract_quotes(response).items()
        quotes_by_run[response["run_id"]] |= {
            (base, target): rate for target, rate in quotes if target != base
        }
    expected = [
        (run_id, *row)
        for run_id in sorted(quotes_by_run)
        for row in solve_least_squares_values(quotes_by_run[run_id])
    ]
    assert (
        collect_sorted(
            rate_fit.fit_currency_values(create_df(spark, RATE_RESPONSES, responses))
        )
        == expected
    )


def compute_optimal_tier_error(prices: list[Decimal], num_tiers: int) -> float:
    log_prices = np.log(np.sort(np.array(prices, dtype=np.longdouble)))
    prefix_sums = np.cumsum([0, *log_prices])
    prefix_squares = np.cumsum([0, *log_prices**2])

    def compute_segment_errors(end: int) -> np.ndarray:
        return (
            prefix_squares[end]
            - prefix_squares[:end]
            - (prefix_sums[end] - prefix_sums[:end]) ** 2 / np.arange(end, 0, -1)
        )

    min_errors, ends = np.array([0] + [np.inf] * len(log_prices)), range(
        1, len(log_prices) + 1
    )
    for _ in range(num_tiers):
        min_errors = np.array(
            [
                0,
                *(
                    np.min(min_errors[:end] + compute_segment_errors(end))
                    for end in ends
                ),
            ]
        )
    return float(min_errors[-1])


def assert_tiers_near_optimal(rows: list[tuple]) -> None:
    prices = [price for price, _, _ in rows]
    tiers = [list(group) for _, group in itertools.groupby(rows, lambda row: row[1])]
    assert [tier[0][1] for tier in tiers] == list(
        range(1, min(5, len(set(prices))) + 1)
    )
    for tier in tiers:
        assert tier[0][2] == approx(
            statistics.geometric_mean(float(row[0]) for row in tier)
        )
    squared_error = sum(
        math.log(float(price) / centroid) ** 2 for price, _, centroid in rows
    )
    assert squared_error <= 1.2 * compute_optimal_tier_error(prices, 5) + 1e-13


def test_tiers_are_near_optimal_for_sample_data(spark, data_dir):
    assert_tiers_near_optimal(
        collect_sorted(price_tiers.price_tier_clusters(spark, data_dir).drop("id"))
    )


@pytest.mark.parametrize(
    "cents",
    [
        [],
        [500, 500],
        [100_000, 100_001, 100_002],
        [1, 10**15, *range(100_000, 100_300)],
        [1, 10**4, 10**8, 10**12, *[200] * 500, 201, 202],
    ],
)
def test_tiers_are_near_optimal_for_edge_case_prices(spark, cents):
    prices_df = create_df(
        spark,
        f"price_in_nok {MONEY_TYPE}",
        [(Decimal(c) / 100,) for c in (*cents, 0, -5)],
    )
    rows = collect_sorted(price_tiers.fit_tiers(prices_df).assign(prices_df))
    assert len(rows) == len(cents)
    assert_tiers_near_optimal(rows)


def test_item_names_predict_prices_of_unseen_items(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    suggestions_df = price_suggestion.suggest_new_prices(
        warehouse, dataset.price_changes
    )
    rows = collect_sorted(suggestions_df)
    stored_ids = {item_id for (item_id,) in collect_sorted(dataset.prices, "id")}
    ordered_changes = collect_sorted(
        parse_valid_changes(dataset.price_changes), "file_name", "line_id", "id", "item"
    )
    first_seen_names = {
        item_id: name
        for _, _, item_id, name in reversed(ordered_changes)
        if item_id not in stored_ids
    }
    assert [row[:2] for row in rows] == sorted(first_seen_names.items())

    known_prices = collect_sorted(
        read_priced_items(spark, data_dir).where("price_in_nok > 0"), "price_in_nok"
    )
    median_price = float(statistics.median(price for (price,) in known_prices))
    price_pairs = [
        (float(actual), predicted)
        for _, _, actual, predicted in rows
        if actual and actual > 0
    ]
    median_log_error = statistics.median(
        abs(math.log(predicted / actual)) for actual, predicted in price_pairs
    )
    assert median_log_error < 0.3 * statistics.median(
        abs(math.log(median_price / actual)) for actual, _ in price_pairs
    )
    report_df = warehouse.read_report(price_suggestion.QUALITY_REPORT)
    assert collect_sorted(report_df, "item_count", "median_log_error") == [
        (len(price_pairs), approx(median_log_error, rel=0.05)),
    ]

    saved_model = ModelStore(warehouse, price_suggestion.MODEL).load()
    assert (
        collect_sorted(
            price_suggestion.with_suggestion(
                suggestions_df.drop("suggested_nok"), saved_model
            )
        )
        == rows
    )


def test_suggestion_is_null_without_stored_prices(spark, warehouse):
    suggestions_df = price_suggestion.suggest_new_prices(
        warehouse, records(spark, {"a": [make_change_record(1, 1)]})
    )
    assert collect_sorted(suggestions_df, "listed_nok", "suggested_nok") == [
        (None, None)
    ]


def test_late_changes_rank_above_on_time_changes_in_holdout_files(
    spark, warehouse, data_dir
):
    changes_df = Dataset(spark, data_dir).price_changes
    rows = collect_sorted(slow_changes.train_and_score_holdout(warehouse, changes_df))
    file_names = sorted({name for (name,) in collect_sorted(changes_df, "file_name")})
    valid_df = parse_valid_changes(changes_df)
    holdout_df = valid_df.where(
        valid_df.file_name.isin(file_names[int(0.8 * len(file_names)) :])
    )

    late_scores, on_time_scores = (
        np.array([p for _, is_late, p in rows if is_late == label])
        for label in (True, False)
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc > 0.85
    report_df = warehouse.read_report(slow_changes.QUALITY_REPORT)
    assert collect_sorted(report_df, "auc") == [(approx(auc, abs=0.002),)]

    saved_model = ModelStore(warehouse, slow_changes.MODEL).load()
    rescored_df = slow_changes.with_slow_probability(
        holdout_df.drop("system_timestamp", "file_name"), saved_model
    )
    assert collect_sorted(rescored_df, "line_id", "slow_probability") == [
        (line_id, p) for line_id, _, p in rows
    ]


@pytest.mark.parametrize(("training_rows", "probability"), [(0, 0.5), (18, 0.05)])
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, warehouse, training_rows, probability
):
    files = {
        "a": [make_change_record(1, 1)] * training_rows,
        "b": [make_change_record(1, 1, 3)],
    }
    scored_df = slow_changes.train_and_score_holdout(warehouse, records(spark, files))
    assert collect_sorted(scored_df, "is_slow", "slow_probability") == [
        (True, approx(probability))
    ]


def test_injected_price_anomalies_are_flagged_with_few_false_positives(
    spark, warehouse, data_dir
):
    dataset = Dataset(spark, data_dir)
    rows = read_table(data_dir, "price_changes")
    # Inject synthetic errors that shift the decimal point by one place.
    corrupted_rows = random.Random(2).sample(
        [r for r in rows if by_hand.typed(r)["price"]], 100
    )
    for row, factor in zip(
        corrupted_rows, itertools.cycle([Decimal(10), Decimal("0.1")])
    ):
        row["price"] = str(Decimal(row["price"]) * factor)
    valid_rows = [row for row in rows if None not in by_hand.typed(row).values()]
    # Add synthetic 100x prices, each sharing its timestamp with the row it was copied from.
    tied_outliers = [
        row | {"line_id": 10**9 + n, "price": str(Decimal(row["price"]) * 100)}
        for n, row in enumerate(
            [r for r in valid_rows if 1 < Decimal(r["price"]) < 1000][::400]
        )
    ]
    versions_df = build_price_versions(
        dataset.prices, create_df(spark, PRICE_CHANGES, rows + tied_outliers)
    )
    scored_df = price_anomalies.score_changes(
        warehouse, versions_df, dataset.rate_responses
    )

    scored_rows = collect_sorted(scored_df, "line_id", "anomaly_score", "reason")
    assert all(math.isfinite(score) and score >= 0 for _, score, _ in scored_rows)
    assert [line_id for line_id, _, _ in scored_rows] == sorted(
        row["line_id"] for row in valid_rows + tied_outliers
    )
    assert (
        statistics.mean(
            bool(reason) for _, _, reason in scored_rows[-len(tied_outliers) :]
        )
        > 0.9
    )
    del scored_rows[-len(tied_outliers) :]
    corrupted_line_ids = {row["line_id"] for row in corrupted_rows}
    assert (
        statistics.mean(
            bool(reason)
            for line_id, _, reason in scored_rows
            if line_id in corrupted_line_ids
        )
        > 0.9
    )
    assert (
        statistics.mean(
            bool(reason)
            for line_id, _, reason in scored_rows
            if line_id not in corrupted_line_ids
        )
        < 0.02
    )
    baseline_params = ModelStore(
        warehouse, price_anomalies.MODEL_NAME
    ).load_parameters()
    assert 0 < price_anomalies.RepricingBaseline(**baseline_params).move_spread < 0.3
