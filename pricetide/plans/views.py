"""Publish converted prices as catalog views and as stored price lists for every currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.money import conversion_sql, convert_price
from pricetide.operators.conversion import with_rate
from pricetide.schemas import NOK, PRICE_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse

_CONVERSION_SQL = conversion_sql()


def convert_prices(prices: DataFrame, rates: DataFrame, target: str = NOK) -> DataFrame:
    """Convert prices to ``target``, returning ``id``, ``item``, ``price`` and ``currency``.

    ``price`` and ``currency`` are null when no exchange rate is available.
    """
    return with_rate(prices, rates, target).select(
        "id",
        "item",
        convert_price().alias("price"),
        col("target_currency").alias("currency"),
    )


def convert_prices_wide(
    prices: DataFrame, rates: DataFrame, target: str = NOK
) -> DataFrame:
    """Return all seven price columns plus the converted price and the exchange rate used."""
    converted_price = convert_price().alias(f"price_in_{target.lower()}")
    return with_rate(prices, rates, target).select(
        *PRICE_COLUMNS, converted_price, "exchange_rate", "target_currency"
    )


def publish_view(warehouse: Warehouse, target: str = NOK) -> str:
    """Create or replace the catalog view equivalent to ``convert_prices`` and return its name."""
    columns = f"id, item, {_CONVERSION_SQL} AS price, target_currency AS currency"
    return _publish(warehouse, f"item_prices_{target.lower()}_view", columns, target)


def publish_wide_view(warehouse: Warehouse, target: str = NOK) -> str:
    """Create or replace the view equivalent to ``convert_prices_wide`` and return its name."""
    columns = f"prices.*, {_CONVERSION_SQL} AS price_in_{target.lower()}, exchange_rate, target_currency"
    return _publish(
        warehouse, f"full_item_prices_{target.lower()}_view", columns, target
    )


def _publish(warehouse: Warehouse, view_name: str, columns: str, target: str) -> str:
    """Create or replace a view that references both tables by name, so it reflects later loads."""
    if not (target.isascii() and target.isalnum()):
        raise ValueError(f"not a currency code: {target!r}")
    warehouse.catalog.create_if_absent()
    run_concurrently(warehouse.spark, warehouse.prices.publish, warehouse.rates.publish)
    qualified_name = f"{warehouse.database}.{view_name}"
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {qualified_name} AS
        WITH rates AS (
            SELECT * FROM {warehouse.rates.view_name} WHERE target_currency = '{target}'
        )
        SELECT {columns}
        FROM {warehouse.prices.view_name} AS prices LEFT JOIN rates ON base_currency = currency
        ORDER BY id
        """)
    return qualified_name


def build_price_lists(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each item's price to every target currency with an available rate.

    An item with no rates gets a single row with a null target currency and price.
    """
    joined = prices.join(rates, col("currency") == col("base_currency"), "left")
    return joined.select("id", "target_currency", convert_price().alias("price"))


def publish_price_lists(warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored price lists, partitioned by target currency, and read them back."""
    price_lists = build_price_lists(warehouse.prices.read(), warehouse.rates.read())
    table = warehouse.partitioned("price_lists", price_lists.schema, "target_currency")
    table.replace(price_lists)
    return table.read()


def prices_in_nok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored prices in NOK, ordered by id, without publishing a view."""
    dataset = Dataset(spark, data_dir)
    return convert_prices(dataset.prices, dataset.rates).orderBy("id")


def prices_in_nok_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows with their NOK price and rate, ordered by id, without publishing."""
    dataset = Dataset(spark, data_dir)
    return convert_prices_wide(dataset.prices, dataset.rates).orderBy("id")


def prices_in_nok_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of all stored prices in NOK."""
    return spark.table(publish_view(Dataset(spark, data_dir).fresh_warehouse()))


def prices_in_nok_full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of all stored columns plus the NOK price and exchange rate."""
    return spark.table(publish_wide_view(Dataset(spark, data_dir).fresh_warehouse()))


def prices_in_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the price lists for all target currencies."""
    return publish_price_lists(Dataset(spark, data_dir).fresh_warehouse())
