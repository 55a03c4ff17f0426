"""Tests for the physical plans that the jobs rely on at scale."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from pricetide.operators.keyed import narrowed_to
from pricetide.operators.timeline import Timeline
from pricetide.plans import load_rules, load_steps, rate_load, views
from pricetide.plans.price_load import load_prices
from pricetide.reports import feed_sketches, price_list, valuation
from pricetide.schemas import PRICES
from pricetide.sources.change_files import ChangeFeed
from pricetide.sources.changes import parse_valid_changes
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import extract_quotes
from pricetide.sources.warehouse import Warehouse
from tests.support.rows import (
    timestamp_at,
    make_change_record,
    collect_sorted,
    create_df,
    records,
    stored_price,
    uid,
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_conversion_pushes_down_rate_filter_and_does_not_shuffle_prices(
    spark, data_dir, capsys
):
    dataset = Dataset(spark, data_dir)
    plan = get_query_plan(views.convert_prices(dataset.prices, dataset.rates), capsys)
    assert "EqualTo(target_currency,NOK)" in plan
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert "created_at" not in plan


def test_text_is_parsed_once_without_shuffle_or_python_udfs(spark, data_root, capsys):
    dataset = Dataset(spark, str(data_root / "sf0.001"))
    changes_plan = get_query_plan(parse_valid_changes(dataset.price_changes), capsys)
    rates_plan = get_query_plan(extract_quotes(dataset.rate_responses), capsys)
    assert changes_plan.count("RLIKE(updated_at") == 1
    assert (
        rates_plan.count("regexp_extract(body")
        == rates_plan.count("regexp_replace(body")
        == 1
    )
    assert not re.search("Exchange|Python", changes_plan + rates_plan)


def test_sketches_prune_unused_columns(spark, data_dir, capsys):
    plan = get_query_plan(feed_sketches.approx_frequent_ids(spark, data_dir), capsys)
    assert "ReadSchema: struct<id:string>" in plan


def test_rank_limit_is_applied_before_shuffle(spark, data_dir, capsys):
    feed = ChangeFeed.from_records(Dataset(spark, data_dir).price_changes)
    for df in (
        load_rules.summarize_files(load_rules.materialize_feed(feed, 0)),
        price_list.top_prices_per_currency(spark, data_dir),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(df, capsys))


def test_chained_windows_on_hot_key_share_one_shuffle_with_one_slice_per_partition(
    spark, hot_keys
):
    df = spark.range(8000).withColumn("key", lit("hot"))
    timeline = Timeline.of(df, ["key"], ["id"]).with_previous("before", col("id"))
    sliced_df = timeline.with_running("so_far", col("id")).sliced
    assert sliced_df.where(spark_partition_id() != col("_slice")).isEmpty()
    assert all(
        500 < row_count < 1500
        for _, row_count in sliced_df.groupBy("_slice").count().collect()
    )


def test_target_currency_filter_prunes_partitions(spark, data_dir, capsys):
    price_lists_df = views.prices_in_all_currencies(spark, data_dir)
    partition_filters = re.findall(
        "PartitionFilters: .*",
        get_query_plan(price_lists_df.where("target_currency = 'NOK'"), capsys),
    )
    assert partition_filters and all(
        "= NOK" in predicate for predicate in partition_filters
    )


def test_spark_job_count_does_not_grow_with_file_count(spark, warehouse):
    changes_df = records(
        spark, {f"{n:04d}": [make_change_record(n, n)] for n in range(1000)}
    )
    sc = spark.sparkContext
    job_group = "load of many files"
    sc.setJobGroup(job_group, job_group)
    load_result = load_prices(warehouse, ChangeFeed.from_records(changes_df))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(load_result.having(load_rules.APPLIED)) == 1000
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) < 30


def test_table_with_overlay_is_read_without_shuffle(spark, tmp_path, configure, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "ware house [1]"))
    warehouse.prices.replace(
        create_df(spark, PRICES, [stored_price(n) for n in range(50)])
    )
    for price in ("1", "2"):
        warehouse.prices.upsert(
            create_df(spark, PRICES, [stored_price(7, price=price)])
        )
    assert warehouse.prices.versions()[-1].label == "overlay"

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    reopened = Warehouse(spark, warehouse.root, database="another_catalog")
    prices_df = reopened.prices.read()
    views.publish_view(reopened)
    for df in (prices_df, spark.table(reopened.prices.view_name)):
        plan = get_query_plan(df, capsys)
        assert "LeftAnti" in plan and "Exchange" not in plan
        assert (
            collect_sorted(df.where("price != 10"), "id", "price") == [(uid(7), 2)]
            and df.count() == 50
        )

    lookup_df = create_df(spark, PRICES, [stored_price(7)])
    pruned_df = reopened.prices.read(
        lambda scan_df: narrowed_to(scan_df, lookup_df, ["id"], 1)
    )
    plan_tree = get_query_plan(pruned_df, capsys).partition("\n\n")[0]
    assert plan_tree.index("LeftAnti") < plan_tree.index("LeftSemi")


def test_high_watermarks_use_single_aggregation_with_column_pruning(
    spark, data_root, capsys
):
    plan = get_query_plan(
        load_steps.batch_high_water_mark(spark, str(data_root / "sf0.001")), capsys
    )
    assert "ReadSchema: struct<file_name:string,system_timestamp:string>" in plan
    assert plan.count("hashpartitioning") == 1


def test_accepted_rows_watermark_prunes_each_scan_to_one_file(
    spark, monkeypatch, capsys
):
    files = {
        f"{n:02d}": [
            make_change_record(2 * n, 10 * n),
            make_change_record(2 * n + 1, 10 * n - 5, 10 * n + 7),
        ]
        for n in range(30)
    }
    feed = ChangeFeed.from_records(records(spark, files))
    plans = []
    original_collect = type(feed.lines).collect

    def record_plan_and_collect(df):
        plans.append(get_query_plan(df, capsys))
        return original_collect(df)

    monkeypatch.setattr(type(feed.lines), "collect", record_plan_and_collect)
    rules = load_rules.LoadRules(advance_on=load_rules.WatermarkPolicy.ACCEPTED_ROWS)
    watermarks = collect_sorted(
        load_rules.evaluate_feed(feed, 0, rules).files(), "mark_after"
    )
    assert watermarks == [(timestamp_at(10 * n + 7 * (n % 2 == 0)),) for n in range(30)]
    partitions = [
        re.search(r"PartitionFilters: .* = (-?\d+)", plan)[1] for plan in plans[1:]
    ]
    assert len(set(partitions)) == len(partitions) == 15


def test_only_pairs_of_retried_base_currencies_are_shuffled(spark, data_root, capsys):
    currency_lists, staged_rates, currencies = rate_load.dry_run(
        Dataset(spark, str(data_root / "sf0.001"))
    )
    plan = get_query_plan(
        rate_load.compute_run_outcomes(currency_lists, staged_rates, currencies), capsys
    )
    assert "CASE WHEN retried" in plan
    assert not re.search(r"hashpartitioning\([^)]*currency", plan)


def test_asof_join_shuffles_changes_once(spark, data_root, capsys):
    plan = get_query_plan(
        valuation.prices_at_historic_rates(spark, str(data_root / "sf0.001")), capsys
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum("_left" in columns for columns in exchange_inputs)
        == plan.count("price_changes.parquet")
        == 1
    )
