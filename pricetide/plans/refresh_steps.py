"""Run individual steps of the currency job for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from pricetide.functions.fields import is_number
from pricetide.plans.currency_load import CurrencyLists, build_currency_upserts
from pricetide.plans.rate_load import (
    RATE_SNAPSHOT,
    get_committed_rates,
    dry_run,
    refresh_currencies_and_rates,
    filter_requested_responses,
    compute_run_outcomes,
    find_unknown_codes,
)
from pricetide.schemas import CURRENCY_COLUMNS, PAIR_COLUMNS, RATE_COLUMNS, RATES
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import (
    parse_currency_entries,
    validate_responses,
    extract_quotes,
    extract_rate_texts,
    filter_valid,
)
from pricetide.sources.scratch import measured
from pricetide.sources.warehouse import Warehouse


def currency_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every currency code with its string name and symbol, if any, before validation."""
    entries_df = parse_currency_entries(Dataset(spark, data_dir).currency_responses)
    return entries_df.select("run_id", *CURRENCY_COLUMNS)


def validate_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency entries that pass validation."""
    entries_df = parse_currency_entries(Dataset(spark, data_dir).currency_responses)
    return filter_valid(entries_df).select("run_id", *CURRENCY_COLUMNS)


def csv_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid currency entries from all runs to a CSV snapshot and read it back."""
    entries_df = validate_currencies(spark, data_dir)
    snapshot = Warehouse.fresh(spark).snapshot("currency_archive", entries_df.schema)
    snapshot.overwrite(entries_df)
    return snapshot.read()


def upsert_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the currency load would upsert, flagging new codes."""
    dataset = Dataset(spark, data_dir)
    currency_lists = CurrencyLists.parse(dataset.currency_responses)
    upserts_df = build_currency_upserts(
        currency_lists.committed(), dataset.fresh_warehouse().currencies.read()
    )
    return upserts_df.select(
        *CURRENCY_COLUMNS, isnotnull("listed_since").alias("is_new")
    )


def failed_base_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate responses, excluding failed requests."""
    validated_df = validate_responses(Dataset(spark, data_dir).rate_responses)
    return validated_df.where("failure IS NULL").select(
        "response_id", "run_id", "base_currency"
    )


def rates_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unvalidated rates from successful responses as raw text, or null if non-numeric."""
    raw_rates_df = extract_rate_texts(Dataset(spark, data_dir).rate_responses).where(
        "failure IS NULL"
    )
    numeric_text = when(is_number(col("rate_text")), col("rate_text"))
    return raw_rates_df.select(
        "response_id", *PAIR_COLUMNS, numeric_text.alias("rate_text")
    )


def validate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that pass validation."""
    return extract_quotes(Dataset(spark, data_dir).rate_responses).select(
        "response_id", *RATE_COLUMNS
    )


def rates_for_valid_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's staged rates: those whose base is valid in the run's currency list."""
    dataset = Dataset(spark, data_dir)
    currency_lists = CurrencyLists.parse(dataset.currency_responses)
    staged_df = extract_quotes(
        filter_requested_responses(currency_lists, dataset.rate_responses)
    )
    return staged_df.select("run_id", "response_id", *RATE_COLUMNS)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes missing from the currency table when staged, with the affected run count."""
    _, staged_df, currencies_df = dry_run(Dataset(spark, data_dir))
    return (
        find_unknown_codes(staged_df, currencies_df)
        .groupBy("code")
        .agg(count("*").alias("run_count"))
    )


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the rate load would upsert, each with its source run."""
    currency_lists, staged_df, currencies_df = dry_run(Dataset(spark, data_dir))
    staged_df = measured(staged_df)
    outcomes_df = measured(
        compute_run_outcomes(currency_lists, staged_df, currencies_df)
    )
    return get_committed_rates(staged_df, outcomes_df).select(*RATE_COLUMNS, "run_id")


def csv_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full currency job and read its rate snapshot with the declared schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    refresh_currencies_and_rates(
        warehouse, dataset.currency_responses, dataset.rate_responses
    )
    return warehouse.snapshot(RATE_SNAPSHOT, RATES).read()
