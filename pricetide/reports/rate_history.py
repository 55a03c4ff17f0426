"""Reconstruct the rate and currency history that the refresh overwrites.

The daily series have one row per currency and day, so their size depends on the date range
rather than on how often the service is polled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    lag,
    lead,
    log,
    max_by,
    min_by,
    sequence,
    stddev,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from pricetide.functions.utc import utc_date
from pricetide.operators.keyed import last_per_key
from pricetide.operators.periods import collapse_into_periods
from pricetide.operators.quantiles import exact_median
from pricetide.plans.currency_load import RUN_ORDER, CurrencyLists
from pricetide.schemas import NOK, PAIR_COLUMNS
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import QUOTE_ORDER, extract_quotes, extract_quotes_to
from pricetide.sources.scratch import checkpoint_rows
from pricetide.sources.warehouse import Warehouse


def compute_daily_bars(responses: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) rates per pair for each UTC day with quotes."""
    sort_key = struct(*QUOTE_ORDER)
    return (
        extract_quotes(responses)
        .groupBy(*PAIR_COLUMNS, utc_date("fetched_at").alias("rate_date"))
        .agg(
            min_by("exchange_rate", sort_key).alias("open_rate"),
            F.max("exchange_rate").alias("high_rate"),
            F.min("exchange_rate").alias("low_rate"),
            max_by("exchange_rate", sort_key).alias("close_rate"),
            count("*").alias("quote_count"),
        )
    )


def store_daily_bars(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Overwrite the date partitions that have quotes in ``responses`` and return the full table."""
    bars = compute_daily_bars(responses)
    table = warehouse.partitioned("daily_rate_bars", bars.schema, "rate_date")
    num_partitions = warehouse.spark.sparkContext.defaultParallelism
    table.replace_partitions(bars.repartition(num_partitions, "rate_date"))
    return table.read()


def get_dated_quotes(responses: DataFrame, target: str = NOK) -> DataFrame:
    """Return the quotes to ``target`` with their base ``currency`` and UTC ``day``."""
    return extract_quotes_to(responses, target).select(
        col("base_currency").alias("currency"),
        utc_date("fetched_at").alias("day"),
        "exchange_rate",
        *QUOTE_ORDER,
    )


def compute_daily_closes(responses: DataFrame, target: str = NOK) -> DataFrame:
    """Return the latest quote per currency and day from ``get_dated_quotes``."""
    return last_per_key(
        get_dated_quotes(responses, target), ["currency", "day"], QUOTE_ORDER
    )


def compute_daily_medians(responses: DataFrame, target: str = NOK) -> DataFrame:
    """Compute each non-target currency's daily median rate (``level``), which is robust to spikes."""
    foreign_quotes = get_dated_quotes(responses, target).where(
        col("currency") != target
    )
    medians = exact_median(foreign_quotes, ["currency", "day"], "exchange_rate")
    return medians.withColumnRenamed("median", "level")


def compute_volatility(
    responses: DataFrame, target: str = NOK, window_days: int = 7
) -> DataFrame:
    """Compute forward-filled daily closes, log returns and rolling volatility per currency.

    Volatility is the standard deviation of the log returns over the trailing ``window_days``.
    """
    closes = compute_daily_closes(responses, target).where(col("currency") != target)
    next_quote_day = lead("day").over(Window.partitionBy("currency").orderBy("day"))
    intervals = closes.withColumn("until", coalesce(date_sub(next_quote_day, 1), "day"))
    forward_filled = intervals.withColumn(
        "rate_date", explode(sequence("day", "until"))
    )

    date_window = Window.partitionBy("currency").orderBy("rate_date")
    close = col("exchange_rate").cast("double")
    returns = forward_filled.select(
        "currency",
        "rate_date",
        col("exchange_rate").alias("close_rate"),
        (col("rate_date") != col("day")).alias("carried"),
        log(close / lag(close).over(date_window)).alias("log_return"),
    )
    rolling_window = date_window.rowsBetween(1 - window_days, Window.currentRow)
    is_full_window = count("log_return").over(rolling_window) == window_days
    return returns.withColumn(
        "volatility", when(is_full_window, stddev("log_return").over(rolling_window))
    )


def compute_return_correlations(daily_rates: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute pairwise Pearson correlations of daily log returns; null if either is constant.

    Returns one row per currency pair. The self-join runs on daily returns only, after all
    processing that scales with the input size.
    """
    previous_rate = lag("level").over(Window.partitionBy("currency").orderBy("day"))
    raw_returns = daily_rates.select(
        "day", "currency", log(col("level") / previous_rate).alias("move")
    )
    returns = checkpoint_rows(raw_returns.where("move IS NOT NULL"))
    left = returns.toDF("day", "currency_a", "a")
    right = returns.toDF("day", "currency_b", "b")
    paired_returns = left.join(right, "day").where("currency_a < currency_b")
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlations = paired_returns.groupBy("currency_a", "currency_b").agg(
        count("*").alias("day_count"), when(both_vary, pearson).alias("correlation")
    )
    return correlations.where(col("day_count") >= min_days)


def build_currency_versions(currency_lists: CurrencyLists) -> DataFrame:
    """Build each currency code's name and symbol history (SCD Type 2) from committed runs."""
    versions = collapse_into_periods(
        currency_lists.committed(),
        ["code"],
        RUN_ORDER,
        ["name", "symbol"],
        count_rows=True,
    )
    return versions.withColumnsRenamed(
        {"period_no": "version_no", "row_count": "run_count"}
    )


def daily_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the daily OHLC rate history of every currency pair."""
    return store_daily_bars(
        Warehouse.fresh(spark), Dataset(spark, data_dir).rate_responses
    )


def nok_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each currency's daily NOK rate, log return and seven-day volatility."""
    return compute_volatility(Dataset(spark, data_dir).rate_responses)


def nok_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations between currencies' daily returns against NOK."""
    return compute_return_correlations(
        compute_daily_medians(Dataset(spark, data_dir).rate_responses)
    )


def currency_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history of name and symbol changes for each currency."""
    return build_currency_versions(
        CurrencyLists.parse(Dataset(spark, data_dir).currency_responses)
    )
