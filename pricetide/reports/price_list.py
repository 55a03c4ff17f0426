"""Reports on the stored price list in NOK: totals, top prices, spreads and missing rates."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from pricetide.functions.utc import utc_month
from pricetide.operators.conversion import select_rates_for_target, with_converted_price
from pricetide.operators.quantiles import approx_quantiles
from pricetide.schemas import MONEY_TYPE
from pricetide.sources.dataset import Dataset

PERCENTILES = (5, 25, 50, 75, 95, 99)


def read_priced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored prices and add the ``price_in_nok`` column used by the reports below."""
    dataset = Dataset(spark, data_dir)
    return with_converted_price(dataset.prices, dataset.rates)


def find_missing_rates(
    prices: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Find raw currency values with no rate to NOK, along with their item count and the cause."""
    currency_counts = prices.groupBy("currency").agg(count("*").alias("item_count"))
    unconverted = currency_counts.join(
        select_rates_for_target(rates), "currency", "left_anti"
    )
    codes = currencies.select("code")
    normalized_code = translate(trim("currency"), ascii_lowercase, ascii_uppercase)
    is_exact = col("currency") == col("exact")
    is_misspelt = isnull("exact") & (normalized_code == col("suggested_code"))
    joined = unconverted.join(codes.toDF("exact"), is_exact, "left").join(
        codes.toDF("suggested_code"), is_misspelt, "left"
    )
    cause = when(isnotnull("exact"), "no_rate").when(
        isnotnull("suggested_code"), "misspelt"
    )
    return joined.select(
        "currency",
        "item_count",
        cause.otherwise("unknown").alias("cause"),
        "suggested_code",
    )


def compute_value_rollup(priced_items: DataFrame) -> DataFrame:
    """Roll up NOK totals by currency and creation month, by currency, and over all items.

    Higher levels are derived from the monthly aggregates, so items are read and shuffled once.
    """
    monthly = priced_items.groupBy(
        "currency", utc_month("created_at").alias("created_month")
    ).agg(
        count("*").alias("items"),
        count_if(isnull("price_in_nok")).alias("unconverted"),
        F.sum("price_in_nok").alias("total"),
        F.min("price_in_nok").alias("least"),
        F.max("price_in_nok").alias("greatest"),
    )

    def aggregate_level(level_name: str, *group_cols: str) -> DataFrame:
        totals = monthly.groupBy(*group_cols).agg(
            zeroifnull(F.sum("items")).alias("item_count"),
            zeroifnull(F.sum("unconverted")).alias("unconverted_count"),
            F.sum("total").cast("decimal(28,2)").alias("total_nok"),
            F.min("least").alias("min_nok"),
            F.max("greatest").alias("max_nok"),
        )
        return totals.select(lit(level_name).alias("group_level"), "*")

    return (
        aggregate_level("month", "currency", "created_month")
        .unionByName(aggregate_level("currency", "currency"), allowMissingColumns=True)
        .unionByName(aggregate_level("all"), allowMissingColumns=True)
    )


def get_most_expensive_items(priced_items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items by NOK price per currency, breaking ties by smallest id.

    Spark pushes the rank limit down to each task before the shuffle.
    """
    rank_window = Window.partitionBy("currency").orderBy(desc("price_in_nok"), "id")
    rank = row_number().over(rank_window).alias("price_rank")
    converted = priced_items.where("price_in_nok IS NOT NULL")
    ranked = converted.select("currency", rank, "id", "item", "price", "price_in_nok")
    return ranked.where(col("price_rank") <= top_n)


def compute_price_spreads(priced_items: DataFrame) -> DataFrame:
    """Compute the range of positive NOK prices for each item name listed in several currencies."""
    per_currency = (
        priced_items.where("price_in_nok > 0")
        .groupBy("item", "currency")
        .agg(
            count("*").alias("listings"),
            F.min("price_in_nok").alias("least"),
            F.max("price_in_nok").alias("greatest"),
        )
    )
    products = per_currency.groupBy("item").agg(
        F.sum("listings").alias("listing_count"),
        count("*").alias("currency_count"),
        F.min("least").alias("min_nok"),
        F.max("greatest").alias("max_nok"),
        min_by("currency", struct("least", "currency")).alias("cheapest_currency"),
        min_by("currency", struct(-col("greatest"), "currency")).alias(
            "dearest_currency"
        ),
    )
    spread = col("max_nok").cast("double") / col("min_nok").cast("double")
    return products.where("currency_count > 1").withColumn("spread", spread)


def estimate_price_quantiles(
    priced_items: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate NOK price percentiles per currency. Each result is an observed price."""
    cents = (col("price_in_nok") * 100).cast("bigint")
    currency_stats = (
        priced_items.where("price_in_nok IS NOT NULL")
        .groupBy("currency")
        .agg(
            count("*").alias("item_count"),
            approx_quantiles(cents, [p / 100 for p in percentiles]).alias("cents"),
        )
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "cents")
    exploded = currency_stats.select("currency", "item_count", inline(percentile_pairs))
    price = (col("cents").cast("decimal(18,0)") / 100).cast(MONEY_TYPE)
    return exploded.select("currency", "pct", "item_count", price.alias("price_in_nok"))


def missing_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why items have no NOK price: a missing rate, misspelt code or unknown currency."""
    dataset = Dataset(spark, data_dir)
    return find_missing_rates(dataset.prices, dataset.rates, dataset.currencies)


def catalog_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NOK value by currency and creation month, with subtotals and a grand total."""
    return compute_value_rollup(read_priced_items(spark, data_dir))


def top_prices_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most expensive items in each listing currency."""
    return get_most_expensive_items(read_priced_items(spark, data_dir))


def cross_currency_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's prices across listing currencies after conversion to NOK."""
    return compute_price_spreads(read_priced_items(spark, data_dir))


def approx_nok_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of NOK prices in each listing currency."""
    return estimate_price_quantiles(read_priced_items(spark, data_dir))
