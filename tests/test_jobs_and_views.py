from decimal import Decimal

import pytest

from pricetide import __main__ as command_line
from pricetide.plans import load_steps, nok_table, views
from pricetide.plans.jobs import JOB_OUTCOMES, JobSettings, run_jobs
from pricetide.schemas import CURRENCY_RESPONSES, PRICES, RATE_RESPONSES, RATES
from tests.support.rows import (
    make_change_record,
    make_currency_response,
    collect_sorted,
    create_df,
    make_rates_df,
    make_rate_response,
    stored_price,
    uid,
    write_csv,
    write_parquet,
)


def test_views_are_sorted_and_reflect_price_and_rate_upserts(spark, warehouse):
    view_name = views.publish_view(warehouse)
    wide_view_name = views.publish_wide_view(warehouse)
    assert spark.table(view_name).collect() == []

    items = [
        stored_price(3, currency="NOK"),
        stored_price(2, currency="eur"),
        stored_price(1),
    ]
    warehouse.prices.upsert(create_df(spark, PRICES, items))
    warehouse.rates.upsert(
        make_rates_df(spark, ("EUR", "NOK", "9"), ("NOK", "EUR", "0.1"))
    )
    warehouse.rates.upsert(make_rates_df(spark, ("EUR", "NOK", "1.5")))
    warehouse.prices.upsert(create_df(spark, PRICES, [stored_price(1, price="-1.15")]))
    assert [tuple(row) for row in spark.table(view_name).collect()] == [
        (uid(1), "item 1", Decimal("-1.73"), "NOK"),
        (uid(2), "item 2", None, None),
        (uid(3), "item 3", None, None),
    ]
    source_dfs = warehouse.prices.read(), warehouse.rates.read()
    assert collect_sorted(spark.newSession().table(wide_view_name)) == collect_sorted(
        views.convert_prices_wide(*source_dfs)
    )
    eur_prices_df = spark.table(views.publish_view(warehouse, "EUR"))
    assert collect_sorted(eur_prices_df) == collect_sorted(
        views.convert_prices(*source_dfs, target="EUR")
    )


@pytest.mark.parametrize(
    "query",
    [
        load_steps.order_by_id,
        views.prices_in_nok,
        views.prices_in_nok_full,
        views.prices_in_nok_full_view,
    ],
)
def test_prices_are_sorted_by_id(spark, tmp_path, query):
    write_parquet(
        tmp_path / "item_prices.parquet", PRICES, map(stored_price, (3, 1, 4, 0, 2))
    )
    write_parquet(tmp_path / "currency_conversion_rates.parquet", RATES, [])
    assert [row.id for row in query(spark, str(tmp_path)).collect()] == [
        uid(n) for n in range(5)
    ]


def test_publish_view_rejects_sql_injection_in_target_currency(warehouse):
    with pytest.raises(ValueError):
        views.publish_view(warehouse, "NOK' OR '1")


def test_materialized_table_stays_in_sync_with_view(spark, warehouse):
    codes = ["EUR", "EUR", "USD", "SEK", "XXX", "EUR"]
    items = [stored_price(index, currency=code) for index, code in enumerate(codes)]
    warehouse.prices.replace(create_df(spark, PRICES, items))
    warehouse.rates.replace(
        make_rates_df(spark, ("EUR", "NOK", "2"), ("USD", "NOK", "3"))
    )
    nok_table.build_nok_table(warehouse)

    changed_items = [
        stored_price(0, price="11"),
        stored_price(1, item="renamed"),
        stored_price(4, price="12", currency="XXX"),
        stored_price(6, currency="XXX"),
    ]
    warehouse.prices.upsert(create_df(spark, PRICES, changed_items))
    warehouse.rates.upsert(
        make_rates_df(spark, ("USD", "NOK", "4"), ("SEK", "NOK", "1"))
    )
    updates_df = nok_table.update_nok_table(warehouse)
    assert collect_sorted(updates_df, "id", "old_price", "new_price", "cause") == [
        (uid(0), 20, 22, "item"),
        (uid(1), 20, 20, "item"),
        (uid(2), 30, 40, "rate"),
        (uid(3), None, 10, "rate"),
        (uid(6), None, None, "new"),
    ]
    materialized_df = nok_table.nok_table(warehouse).read().drop("listed")
    assert collect_sorted(materialized_df) == collect_sorted(
        spark.table(views.publish_view(warehouse))
    )
    assert collect_sorted(nok_table.update_nok_table(warehouse)) == []


def test_cli_runs_all_jobs_on_empty_warehouse(spark, tmp_path, capsys, monkeypatch):
    currencies = {code: {"name": code, "symbol": None} for code in ("EUR", "NOK")}
    currency_responses = [make_currency_response(1, 0, currencies)]
    rate_responses = [make_rate_response(1, "EUR", 0, {"NOK": 11.505})]
    write_parquet(
        tmp_path / "currency_responses.parquet", CURRENCY_RESPONSES, currency_responses
    )
    write_parquet(tmp_path / "rate_responses.parquet", RATE_RESPONSES, rate_responses)
    write_csv(
        tmp_path / "changes" / "1.csv", [make_change_record(1, 1, price="259.50")]
    )
    write_csv(
        tmp_path / "changes" / "2.csv",
        [make_change_record(2, 2), make_change_record(2, 3)],
    )
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--database", "shop"]
    changes_args = ["--changes", str(tmp_path / "changes")]
    assert (
        command_line.main(
            [*warehouse_args, *changes_args, "--responses", str(tmp_path)]
        )
        == 3
    )
    assert (
        "batch: partial (1 applied, 1 failed; 2.csv: duplicate_id)"
        in capsys.readouterr().out
    )
    assert collect_sorted(spark.table("shop.item_prices_nok_view"), "price") == [
        (Decimal("2985.55"),)
    ]

    quarantine_args = [
        "--job",
        "batch",
        "--files",
        "2.csv",
        "--on-bad-data",
        "quarantine-rows",
    ]
    assert command_line.main([*warehouse_args, *changes_args, *quarantine_args]) == 0
    assert spark.table("shop.item_prices_nok_view").count() == 2

    with pytest.raises(SystemExit):
        command_line.main([*warehouse_args, "--job", "currencies"])


def test_failed_job_does_not_block_other_jobs(warehouse, tmp_path):
    write_csv(tmp_path / "changes" / "1.csv", [make_change_record(1, 1)])
    run_jobs(
        warehouse, JobSettings(str(tmp_path / "nowhere"), str(tmp_path / "changes"))
    )
    assert collect_sorted(warehouse.read_report(JOB_OUTCOMES), "job", "status") == [
        ("batch", "ok"),
        ("currencies", "error"),
        ("view", "ok"),
    ]
