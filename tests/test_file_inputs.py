"""Ingestion of the archive, JSON responses, snapshots and seed data. All input is synthetic."""

import json
from decimal import Decimal

import pytest

from pricetide import __main__ as command_line
from pricetide.plans import snapshot_restore, starting_data
from pricetide.plans.jobs import JobSettings, run_jobs
from pricetide.plans.response_ingest import ResponseStore
from pricetide.schemas import CURRENCIES, CURRENCY_COLUMNS, PRICES, RATE_COLUMNS, RATES
from pricetide.sources.dataset import Dataset
from tests.support.rows import (
    backdate_file,
    make_currency_response,
    collect_sorted,
    create_df,
    make_rate_response,
    stored_price,
    uid,
    write_parquet,
)
from tests.support.scans import count_csv_lines

RATE_HEADER = ",".join(RATE_COLUMNS)


def test_currency_job_ingests_json_files_and_rejects_invalid_ones(warehouse, tmp_path):
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()

    def write_json_lines(file_name: str, *lines) -> None:
        serialized = (
            line if isinstance(line, str) else json.dumps(line, default=str)
            for line in lines
        )
        (responses_dir / file_name).write_text("\n".join(serialized), encoding="utf-8")

    currency_response = make_currency_response(
        1, 0, {code: {"name": code, "symbol": "¤"} for code in "AB"}
    )
    write_json_lines(
        "first +1.json", currency_response, make_rate_response(1, "A", 0, {"B": 2}), ""
    )
    write_json_lines(
        "cut.json", make_rate_response(2, "B", 0, {"A": 9}), '{"run_id": 1, "bo'
    )
    write_json_lines("thin.json", '{"run_id": 1}')
    write_json_lines("_hidden.json", currency_response)
    (outcome,) = run_jobs(
        warehouse, JobSettings(response_files=str(responses_dir)), "currencies"
    )
    expected_errors = {
        "cut.json: bad_json",
        "thin.json: missing_field",
        "_hidden.json: hidden_name",
    }
    assert (
        outcome.status == "partial"
        and set(outcome.detail.split("; ")[1:]) == expected_errors
    )
    assert collect_sorted(warehouse.rates.read(), *RATE_COLUMNS) == [("A", "B", 2)]

    write_json_lines(
        "cut.json",
        currency_response,
        make_rate_response(1, "A", 0, "other"),
        *[make_rate_response(2, "B", 0, "", status=None)] * 2,
    )
    backdate_file(responses_dir / "cut.json", days=30)
    store = ResponseStore(warehouse)
    assert store.ingest(str(responses_dir)).keys() == {
        "cut.json",
        "thin.json",
        "_hidden.json",
    }
    assert collect_sorted(store.lists.read(), "run_id", "delivery") == [(1, 1)]
    stored_rows = collect_sorted(
        store.rates.read(), "response_id", "status", "body", "delivery"
    )
    assert stored_rows == [(1, 200, '{"rates": {"B": 2}}', 1), (2, None, "", 2)]


def restore_and_get_rejection_reasons(
    warehouse, tmp_path, currencies_csv: str, rates_csv: str
) -> list[str]:
    paths = tmp_path / "currencies.csv", tmp_path / "rates.csv"
    for path, content in zip(paths, (currencies_csv, rates_csv)):
        path.write_bytes(content.encode())
    rejected_df = snapshot_restore.restore_snapshots(warehouse, *map(str, paths))
    return [reason for _, reason in collect_sorted(rejected_df, "source", "reason")]


def test_restore_reads_each_line_once_and_validates_each_run(
    spark, warehouse, tmp_path, monkeypatch
):
    currencies_by_run = {
        1: ["A,Ay,", "B,Bee,b"],
        2: ["C,Cee,", "C,Cee,"],
        3: [",Nameless,"],
    }
    rates_by_run = {
        1: ["A,B,2"],
        2: ["A,C,3"],
        3: ["A,B,4"] * 2,
        4: ["A,,5"],
        5: ["A,B,0"],
        6: ["A,B,"],
    }
    paths = tmp_path / "currencies.csv", tmp_path / "rates.csv"
    for path, columns, runs in zip(
        paths, (CURRENCY_COLUMNS, RATE_COLUMNS), (currencies_by_run, rates_by_run)
    ):
        lines = [
            f"2025-03-0{run_id}T00:00:00Z,{run_id},{row}"
            for run_id in runs
            for row in runs[run_id]
        ]
        path.write_text(
            "\n".join([",".join(["fetched_at", "run_id", *columns]), *lines])
        )

    lines_read = count_csv_lines(spark, monkeypatch)
    rejected_df = snapshot_restore.restore_snapshots(
        warehouse, *map(str, paths), by_run=True
    )
    assert [row[1:] for row in collect_sorted(rejected_df)] == [
        (2, "repeated_key"),
        (3, "null_value"),
        (2, "unknown_code"),
        (3, "repeated_key"),
        (4, "null_value"),
        (5, "bad_value"),
        (6, "null_value"),
    ]
    assert collect_sorted(warehouse.rates.read(), *RATE_COLUMNS, "run_id") == [
        ("A", "B", 2, 1)
    ]
    assert lines_read.value == sum(len(path.read_text().splitlines()) for path in paths)


def test_currency_and_rate_snapshots_are_upserted_with_full_precision(
    spark, warehouse, tmp_path
):
    warehouse.currencies.replace(
        create_df(spark, CURRENCIES, [("A", "Old", "a"), ("C", "Kept", None)])
    )
    currencies_csv = 'code,name,symbol\r\nA,"New, ""A""",\r\nB, Bee ,€\r\n'
    assert (
        restore_and_get_rejection_reasons(
            warehouse, tmp_path, currencies_csv, f"{RATE_HEADER}\r\nB,C,1.5e-20"
        )
        == []
    )
    stored_rows = collect_sorted(warehouse.currencies.read(), *CURRENCY_COLUMNS)
    assert stored_rows == [
        ("A", 'New, "A"', None),
        ("B", " Bee ", "€"),
        ("C", "Kept", None),
    ]
    assert collect_sorted(warehouse.rates.read(), *RATE_COLUMNS) == [
        ("B", "C", Decimal("1.5e-20"))
    ]


@pytest.mark.parametrize(
    ("currencies", "rates", "reasons"),
    [
        ("code,name,symbol\nA,a,\nA,a,", "A,A,1", ["repeated_key", "unknown_code"]),
        ("code,name,symbol\nA,a,\nB,,b", "A,A,one", ["null_value", "bad_value"]),
        ("name,code,symbol\na,A,", "A,A,1,1", ["bad_header", "malformed"]),
    ],
)
def test_invalid_snapshot_is_rejected_entirely(
    warehouse, tmp_path, currencies, rates, reasons
):
    assert (
        restore_and_get_rejection_reasons(
            warehouse, tmp_path, currencies, f"{RATE_HEADER}\n{rates}"
        )
        == reasons
    )
    for table in (warehouse.currencies, warehouse.rates):
        assert table.exists() and table.read().isEmpty()


def test_currencies_persist_when_rates_are_rejected_and_report_is_idempotent(
    warehouse, tmp_path
):
    rates_csv = f"{RATE_HEADER}\nA,A,1\nA,A,1"
    assert restore_and_get_rejection_reasons(
        warehouse, tmp_path, "code,name,symbol\nA,a,", rates_csv
    ) == ["repeated_key"]
    paths = [str(tmp_path / name) for name in ("currencies.csv", "rates.csv")]
    (outcome,) = run_jobs(warehouse, JobSettings(snapshots=paths), "restore")
    assert outcome.status == "partial" and outcome.detail.endswith(
        "rates.csv: repeated_key"
    )
    assert collect_sorted(warehouse.currencies.read(), "code") == [("A",)]
    assert warehouse.read_report(snapshot_restore.REJECTED_SNAPSHOTS).count() == 1


def test_seed_data_is_loaded_only_without_constraint_violations(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_seed_data(prices: list, currencies: list, currency_pairs: list) -> None:
        write_parquet(tmp_path / "item_prices.parquet", PRICES, prices)
        write_parquet(tmp_path / "currencies.parquet", CURRENCIES, currencies)
        rates = [(*pair, Decimal(1)) for pair in currency_pairs]
        write_parquet(tmp_path / "currency_conversion_rates.parquet", RATES, rates)

    prices_with_nulls = [
        stored_price(1, id=None),
        stored_price(2, id=None),
        stored_price(3, item=None),
    ]
    write_seed_data(prices_with_nulls, [("A", "a", None)], ["AA", "AA", "AB"])
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    cli_args = [
        "--warehouse",
        warehouse.root,
        "--job",
        "view",
        "--start-from",
        str(tmp_path),
    ]
    assert command_line.main(cli_args) == 3
    assert not (warehouse.prices.exists() or warehouse.currencies.exists())
    assert collect_sorted(
        warehouse.read_report(starting_data.STARTING_DATA_VIOLATIONS).drop(
            "reported_at"
        )
    ) == [
        ("currency_conversion_rates", "A", "A", "repeated_key", 2),
        ("currency_conversion_rates", "A", "B", "unknown_code", 1),
        ("item_prices", None, None, "null_value", 2),
        ("item_prices", uid(3), None, "null_value", 1),
    ]

    write_seed_data([stored_price(1)], [("A", "a", None)], ["AA"])
    assert starting_data.start_from(warehouse, Dataset(spark, str(tmp_path))).isEmpty()
    assert collect_sorted(warehouse.prices.read(), "id") == [(uid(1),)]
