"""Tests for the currency and rate refresh job. All responses are synthetic."""

import re
from decimal import Decimal

import pytest

from pricetide.plans import currency_load, rate_load
from pricetide.plans.currency_load import CurrencyLists
from pricetide.plans.rate_load import refresh_currencies_and_rates
from pricetide.reports.rate_history import build_currency_versions
from pricetide.schemas import (
    CURRENCIES,
    CURRENCY_COLUMNS,
    CURRENCY_RESPONSES,
    RATE_COLUMNS,
    RATE_RESPONSES,
    RATES,
)
from pricetide.sources.dataset import Dataset
from pricetide.sources.snapshots import CsvSnapshot
from tests.support import by_hand
from tests.support.rows import (
    timestamp_at,
    make_currency_response,
    collect_sorted,
    create_df,
    sort_rows,
    make_rates_df,
    read_table,
    make_rate_response,
)


def make_currency_entry(name, symbol="¤"):
    return {"name": name, "symbol": symbol}


# Run IDs decrease over time.
SAMPLE_CURRENCY_RESPONSES = [
    make_currency_response(
        9, 1, {"EUR": make_currency_entry("Euro", "€"), "BAD": make_currency_entry(5)}
    ),
    make_currency_response(8, 2, {"EUR": make_currency_entry("Euro", "€")}),
    make_currency_response(
        7, 3, {"EUR": make_currency_entry("Ecu"), "SEK": make_currency_entry("")}
    ),
    make_currency_response(6, 4, {"EUR": make_currency_entry("Euro", "")}),
    make_currency_response(5, 5, "<html>"),
    make_currency_response(
        4,
        6,
        {"USD": make_currency_entry("Dollar"), "NOK": make_currency_entry("Krone")},
    ),
]
SAMPLE_RATE_RESPONSES = [
    make_rate_response(1, "EUR", 1, {"NOK": 11, "EUR": 0}, run=9),
    make_rate_response(2, "BAD", 1, {"NOK": 5}, run=9),
    make_rate_response(3, "EUR", 2, {"EUR": 1, "USD": 1.1}, run=8),
    make_rate_response(4, "EUR", 3, {"NOK": 13}, run=7),
    make_rate_response(5, "EUR", 4, {"NOK": 14}, run=6),
    make_rate_response(6, "EUR", 4, {"NOK": 14}, run=6),
    make_rate_response(7, "EUR", 5, {"NOK": 15}, run=5),
    make_rate_response(8, "USD", 6, {"NOK": "10.000000000000000000001"}, run=4),
    make_rate_response(9, "NOK", 6, {"NOK": 2}, run=4, status=503),
    make_rate_response(10, "EUR", 7, {"NOK": 17}, run=99),
]


def make_input_dfs(spark):
    return create_df(spark, CURRENCY_RESPONSES, SAMPLE_CURRENCY_RESPONSES), create_df(
        spark, RATE_RESPONSES, SAMPLE_RATE_RESPONSES
    )


def test_each_load_is_atomic_per_run_and_replay_is_idempotent(spark, warehouse):
    warehouse.currencies.replace(
        create_df(spark, CURRENCIES, [("NOK", "Old", "kr"), ("DEM", "Mark", None)])
    )
    warehouse.rates.replace(make_rates_df(spark, ("NOK", "NOK", "1")))
    for new_run_count in (6, 0):
        assert (
            refresh_currencies_and_rates(warehouse, *make_input_dfs(spark)).count()
            == new_run_count
        )
        assert collect_sorted(
            warehouse.read_report(rate_load.RATE_RUNS), *rate_load.OUTCOME_COLUMNS
        ) == [
            (4, 2, "applied", 1, "applied"),
            (5, 0, "empty", 0, "empty"),
            (6, 1, "applied", 2, "duplicate_pair"),
            (7, 2, "failed", 1, "applied"),
            (8, 1, "applied", 2, "unknown_code"),
            (9, 1, "applied", 1, "applied"),
        ]
        assert collect_sorted(warehouse.currencies.read(), *CURRENCY_COLUMNS) == [
            ("DEM", "Mark", None),
            ("EUR", "Euro", None),
            ("NOK", "Krone", "¤"),
            ("USD", "Dollar", "¤"),
        ]
        usd_rate = ("USD", "NOK", Decimal("10.000000000000000000001"))
        rates = collect_sorted(warehouse.rates.read(), *RATE_COLUMNS)
        assert rates == [("EUR", "NOK", 13), ("NOK", "NOK", 1), usd_rate]

    assert collect_sorted(
        warehouse.snapshot(rate_load.RATE_SNAPSHOT, RATES).read()
    ) == [usd_rate]
    currency_snapshot_df = warehouse.snapshot(
        currency_load.CURRENCY_SNAPSHOT, CURRENCIES
    ).read()
    assert collect_sorted(currency_snapshot_df) == [
        ("NOK", "Krone", "¤"),
        ("USD", "Dollar", "¤"),
    ]
    rejected_rates = collect_sorted(
        warehouse.read_report(rate_load.REJECTED_RATES), "response_id", "reject_reason"
    )
    assert rejected_rates == [(1, "not_positive"), (9, "bad_status")]
    rejected_currencies_df = warehouse.read_report(currency_load.REJECTED_CURRENCIES)
    assert collect_sorted(rejected_currencies_df, "code", "reject_reason") == [
        ("BAD", "bad_name")
    ]


def test_rejects_are_reported_without_scanning_valid_quotes(
    spark, warehouse, monkeypatch, capsys
):
    captured_reports = {}
    original_report = warehouse.report

    def capture_report(name, rows, key=()):
        captured_reports[name] = rows
        original_report(name, rows, key)

    monkeypatch.setattr(warehouse, "report", capture_report)
    null_response = make_rate_response(11, "NOK", 6, None, run=4, status=None)
    responses_df = create_df(
        spark, RATE_RESPONSES, [*SAMPLE_RATE_RESPONSES, null_response, null_response]
    )
    refresh_currencies_and_rates(warehouse, make_input_dfs(spark)[0], responses_df)
    rejects = collect_sorted(
        warehouse.read_report(rate_load.REJECTED_RATES), "response_id", "reject_reason"
    )
    assert rejects == [(1, "not_positive"), (9, "bad_status"), *[(11, "no_answer")] * 2]

    source_df = captured_reports[rate_load.REJECTED_RATES]
    source_df.explain("formatted")
    assert re.search("PartitionFilters: .*is_met", capsys.readouterr().out)
    input_files = {
        name for (name,) in collect_sorted(source_df.selectExpr("input_file_name()"))
    }
    assert spark.read.parquet(*input_files).count() == len(rejects)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_runs_without_rate_responses_have_no_staged_or_rejected_rates(spark, warehouse):
    empty_df = create_df(spark, RATE_RESPONSES, [])
    outcomes_df = refresh_currencies_and_rates(
        warehouse, make_input_dfs(spark)[0], empty_df
    )
    assert collect_sorted(outcomes_df, "staged_rates", "rate_status") == [
        (0, "empty")
    ] * len(SAMPLE_CURRENCY_RESPONSES)
    assert warehouse.read_report(rate_load.REJECTED_RATES).isEmpty()


def test_rerun_parses_only_runs_with_new_responses_and_preserves_time_order(
    spark, warehouse
):
    def refresh(currency_rows, rate_rows) -> list[tuple]:
        input_dfs = create_df(spark, CURRENCY_RESPONSES, currency_rows), create_df(
            spark, RATE_RESPONSES, rate_rows
        )
        return collect_sorted(
            refresh_currencies_and_rates(warehouse, *input_dfs), "run_id"
        )

    def make_currency_row(run_id: int) -> dict:
        return make_currency_response(
            run_id,
            run_id,
            {
                "A": make_currency_entry(f"A{run_id}"),
                "B": make_currency_entry("B"),
                "C": make_currency_entry(None),
            },
        )

    rate_responses = [
        make_rate_response(2, "A", 2, {"B": 2, "A": 0}, run=2),
        make_rate_response(3, "A", 3, {"B": 3}, run=3),
    ]
    assert refresh([make_currency_row(2), make_currency_row(3)], rate_responses) == [
        (2,),
        (3,),
    ]
    rate_responses += [
        make_rate_response(1, "A", 1, {"B": 1}, run=1),
        make_rate_response(4, "B", 2, {"A": 4}, run=2),
    ]
    assert refresh(
        [make_currency_row(1), make_currency_row(2), make_currency_row(3)],
        rate_responses,
    ) == [(1,), (2,)]

    assert collect_sorted(warehouse.currencies.read(), "name") == [("A3",), ("B",)]
    assert collect_sorted(warehouse.rates.read(), *RATE_COLUMNS) == [
        ("A", "B", 3),
        ("B", "A", 4),
    ]
    assert collect_sorted(
        warehouse.snapshot(rate_load.RATE_SNAPSHOT, RATES).read()
    ) == [("A", "B", 3)]
    assert collect_sorted(
        warehouse.read_report(rate_load.REJECTED_RATES), "response_id"
    ) == [(2,)]
    assert warehouse.read_report(currency_load.REJECTED_CURRENCIES).count() == 3


@pytest.mark.parametrize(
    "name", [currency_load.CURRENCY_SNAPSHOT, rate_load.RATE_SNAPSHOT]
)
def test_failed_snapshot_readback_aborts_commit(spark, warehouse, monkeypatch, name):
    original_read = CsvSnapshot.read
    monkeypatch.setattr(
        CsvSnapshot,
        "read",
        lambda self: original_read(self).limit(0 if self.path.endswith(name) else 99),
    )
    with pytest.raises(OSError, match="too few"):
        refresh_currencies_and_rates(warehouse, *make_input_dfs(spark))
    assert warehouse.rates.read().isEmpty()
    assert warehouse.currencies.read().isEmpty() == (
        name == currency_load.CURRENCY_SNAPSHOT
    )


def test_batch_refresh_of_sample_runs_matches_sequential_refresh(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    expected_currencies = {
        code: (name, symbol)
        for code, name, symbol in collect_sorted(dataset.currencies)
    }
    expected_rates = {
        (base, target): rate for base, target, rate in collect_sorted(dataset.rates)
    }
    responses = (
        read_table(data_dir, name) for name in ("currency_responses", "rate_responses")
    )
    by_hand.apply_refresh_runs(expected_currencies, expected_rates, *responses)

    warehouse = dataset.fresh_warehouse()
    refresh_currencies_and_rates(
        warehouse, dataset.currency_responses, dataset.rate_responses
    )
    actual = collect_sorted(warehouse.currencies.read(), *CURRENCY_COLUMNS)
    assert actual == sort_rows(
        (code, *values) for code, values in expected_currencies.items()
    )
    actual = collect_sorted(warehouse.rates.read(), *RATE_COLUMNS)
    assert actual == sort_rows((*pair, rate) for pair, rate in expected_rates.items())


def test_archive_rates_is_idempotent(spark, warehouse):
    currency_responses_df, rate_responses_df = make_input_dfs(spark)
    currency_lists = CurrencyLists.parse(currency_responses_df)
    for _ in range(2):
        archive_df = rate_load.archive_rates(
            warehouse, currency_lists, rate_responses_df
        )
    assert [run_id for (run_id,) in collect_sorted(archive_df, "run_id")] == [
        4,
        6,
        6,
        7,
        8,
        8,
        9,
    ]


def test_currency_history_excludes_failed_runs(spark):
    versions_df = build_currency_versions(
        CurrencyLists.parse(make_input_dfs(spark)[0])
    ).where("code = 'EUR'")
    assert collect_sorted(versions_df) == [
        ("EUR", 1, "Euro", "€", timestamp_at(1), timestamp_at(4), 2),
        ("EUR", 2, "Euro", None, timestamp_at(4), None, 1),
    ]
