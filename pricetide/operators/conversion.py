"""Exchange rate lookup and price conversion.

Currency codes must match exactly; identity, inverse and cross rates are not inferred. The joins
have no hints: Spark broadcasts the rates if they are small enough, and otherwise shuffles and
splits the skewed currency partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from pricetide.functions.money import convert_price
from pricetide.schemas import NOK, PAIR_COLUMNS


def select_rates_for_target(rates: DataFrame, target: str = NOK) -> DataFrame:
    """Select ``currency``, ``exchange_rate`` and ``target_currency`` for one target currency."""
    return rates.where(col("target_currency") == target).select(
        col("base_currency").alias("currency"), "exchange_rate", "target_currency"
    )


def with_rate(prices: DataFrame, rates: DataFrame, target: str = NOK) -> DataFrame:
    """Add ``exchange_rate`` and ``target_currency``, both null for a currency without a rate."""
    joined = prices.join(select_rates_for_target(rates, target), "currency", "left")
    return joined.select(*prices.columns, "exchange_rate", "target_currency")


def with_converted_price(
    prices: DataFrame,
    rates: DataFrame,
    output_col: str = "price_in_nok",
    target: str = NOK,
) -> DataFrame:
    """Add the price in the target currency as ``output_col``, null if there is no matching rate."""
    return with_rate(prices, rates, target).select(
        *prices.columns, convert_price().alias(output_col)
    )


def with_orphan_flag(
    rates: DataFrame, currencies: DataFrame, match_condition: Column | None = None
) -> DataFrame:
    """Add ``is_orphan``, true if a rate's base or target matches no ``code`` in ``currencies``.

    ``match_condition`` is an extra predicate on the rate and currency that a match must satisfy.
    """
    flagged = rates.withColumn("is_orphan", lit(False))
    is_matched = (
        isnotnull("code")
        if match_condition is None
        else isnotnull("code") & match_condition
    )
    for currency_col in PAIR_COLUMNS:
        flagged = flagged.join(
            currencies, col(currency_col) == col("code"), "left"
        ).select(*rates.columns, (col("is_orphan") | ~is_matched).alias("is_orphan"))
    return flagged
