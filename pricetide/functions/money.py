"""Exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pricetide.schemas import MONEY_TYPE


def conversion_sql(price_col: str = "price", rate_col: str = "exchange_rate") -> str:
    """Build the SQL expression for price times rate, which is null if the rate is null.

    The exact product is rounded once to two decimal places, half away from zero.
    """
    return f"CAST(round({price_col} * {rate_col}, 2) AS {MONEY_TYPE})"


def convert_price(price_col: str = "price", rate_col: str = "exchange_rate") -> Column:
    """Return ``conversion_sql`` as a Column expression for the DataFrame API."""
    return expr(conversion_sql(price_col, rate_col))
