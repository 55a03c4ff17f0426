"""NOK valuations at historical exchange rates, unlike the views, which use only current rates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, last, min_by, struct, when

from pricetide.functions.money import convert_price
from pricetide.functions.utc import utc_date
from pricetide.operators.asof import asof_join
from pricetide.operators.balances import compute_daily_balances
from pricetide.operators.conversion import with_converted_price
from pricetide.operators.keyed import first_per_key, last_per_key
from pricetide.reports.price_history import compute_period_closes
from pricetide.reports.rate_history import compute_daily_closes
from pricetide.schemas import MONEY_TYPE, PAIR_COLUMNS, RATE_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources.changes import (
    FEED_ORDER,
    newest_first,
    build_price_versions,
    parse_valid_changes,
)
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import QUOTE_ORDER, extract_quotes_to
from pricetide.sources.scratch import checkpoint_rows, measured

MID_OCTOBER_2024 = datetime(2024, 10, 15, tzinfo=UTC)


def get_latest_rates(quotes: DataFrame) -> DataFrame:
    """Return a rate table with the latest quote for each currency pair."""
    return measured(
        last_per_key(quotes, PAIR_COLUMNS, QUOTE_ORDER).select(*RATE_COLUMNS)
    )


def convert_at_historic_rates(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Convert each valid change to NOK using the latest quote as of its ``updated_at``."""
    columns = ("line_id", "id", "price", "currency", "updated_at")
    quotes = extract_quotes_to(responses).select(
        col("base_currency").alias("currency"),
        col("fetched_at").alias("quoted_at"),
        "response_id",
        "exchange_rate",
    )
    joined = asof_join(
        parse_valid_changes(records).select(*columns),
        quotes,
        key=["currency"],
        left_order=("updated_at", "line_id"),
        right_order=("quoted_at", "response_id"),
        left_outline=records.select(
            "currency", col("updated_at").try_cast("timestamp")
        ),
    )
    return joined.select(
        *columns, "quoted_at", "exchange_rate", convert_price().alias("price_in_nok")
    )


def get_price_list_as_of(
    versions: DataFrame, responses: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each item's latest version at the latest NOK rate, both as of ``cutoff``."""
    columns = ("id", "item", "price", "currency", "system_timestamp")
    eligible = versions.where(col("system_timestamp") <= cutoff).select(
        *columns, *FEED_ORDER
    )
    rates = get_latest_rates(
        extract_quotes_to(responses.where(col("fetched_at") <= cutoff))
    )
    latest_versions = first_per_key(eligible, ["id"], newest_first()).select(*columns)
    return with_converted_price(latest_versions, rates)


def compute_revaluation(
    versions: DataFrame, rates: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute each stored item's old and new NOK price, and break down the difference.

    ``price_effect`` is the effect of repricing at the stored rates; ``rate_effect`` is the rest.
    """
    price_struct = struct("price", "currency")
    items = versions.groupBy("id").agg(
        F.max(when(isnull("line_id"), price_struct)).alias("stored"),
        min_by(price_struct, struct(*newest_first())).alias("newest"),
    )
    valued = items.where("stored IS NOT NULL")
    for output_column, version_column, rate_table in (
        ("old_nok", "stored", rates),
        ("repriced_nok", "newest", rates),
        ("new_nok", "newest", get_latest_rates(extract_quotes_to(responses))),
    ):
        priced = valued.select("*", f"{version_column}.*")
        valued = with_converted_price(priced, rate_table, output_column).drop(
            "price", "currency"
        )
    return valued.select(
        "id",
        "old_nok",
        "new_nok",
        (col("repriced_nok") - col("old_nok")).cast(MONEY_TYPE).alias("price_effect"),
        (col("new_nok") - col("repriced_nok")).cast(MONEY_TYPE).alias("rate_effect"),
    )


def compute_daily_values(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the closing item count and value per currency for each day with a rate request.

    Totals are cumulative sums of deltas: each item's daily closing version is added and its
    previous one subtracted. The cost scales with the number of changes, not items times days.
    """
    deltas, closing_rates, calendar = run_concurrently(
        versions.sparkSession,
        lambda: checkpoint_rows(_compute_daily_deltas(versions)),
        lambda: checkpoint_rows(
            compute_daily_closes(responses).select("currency", "day", "exchange_rate")
        ),
        lambda: checkpoint_rows(
            responses.select(utc_date("fetched_at").alias("day")).distinct()
        ),
    )
    balances = compute_daily_balances(
        calendar, deltas, ["currency"], ["item_count", "total_price"]
    )
    # Closing rates have a null item count, so they sort before the same day's balance.
    window = Window.partitionBy("currency").orderBy("day", "item_count")
    rate = last("exchange_rate", ignorenulls=True).over(window)
    valued = balances.unionByName(closing_rates, allowMissingColumns=True).withColumn(
        "exchange_rate", rate
    )
    total_nok = col("total_price").cast("double") * col("exchange_rate").cast("double")
    return valued.where("item_count > 0").select(
        col("day").alias("value_date"),
        "currency",
        "item_count",
        col("total_price").cast("decimal(28,2)"),
        "exchange_rate",
        total_nok.alias("total_nok"),
    )


def _compute_daily_deltas(versions: DataFrame) -> DataFrame:
    deltas = expr("stack(2, new.currency, 1, new.price, old.currency, -1, -old.price)")
    return (
        compute_period_closes(versions, utc_date)
        .select("day", deltas.alias("currency", "items", "price"))
        .where("currency IS NOT NULL")
        .groupBy("currency", "day")
        .agg(F.sum("items").alias("item_count"), F.sum("price").alias("total_price"))
    )


def prices_at_historic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid change in NOK, at the rate in effect when the change was made."""
    dataset = Dataset(spark, data_dir)
    return convert_at_historic_rates(dataset.price_changes, dataset.rate_responses)


def prices_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_OCTOBER_2024
) -> DataFrame:
    """Return a snapshot of the price list, with NOK prices, as of ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    return get_price_list_as_of(
        build_price_versions(dataset.prices, dataset.price_changes),
        dataset.rate_responses,
        cutoff,
    )


def nok_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue stored items at the latest prices and rates, separating price and rate effects."""
    dataset = Dataset(spark, data_dir)
    versions = build_price_versions(dataset.prices, dataset.price_changes)
    return compute_revaluation(versions, dataset.rates, dataset.rate_responses)


def daily_catalog_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list's daily item count and NOK value per currency."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_values(
        build_price_versions(dataset.prices, dataset.price_changes),
        dataset.rate_responses,
    )
