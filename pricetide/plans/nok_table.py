"""Materialize the NOK view so that consumers can avoid the cost of its join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from pricetide.plans.price_load import load_prices
from pricetide.plans.rate_load import refresh_currencies_and_rates
from pricetide.plans.views import convert_prices_wide
from pricetide.schemas import MONEY_TYPE, PRICE_TYPE
from pricetide.session import run_concurrently
from pricetide.sources.change_files import ChangeFeed
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows
from pricetide.sources.tables import KeyedTable
from pricetide.sources.warehouse import Warehouse

_SCHEMA = (
    f"id string, item string, price {MONEY_TYPE}, currency string, "
    f"listed struct<price: {PRICE_TYPE}, currency: string>"
)


def nok_table(warehouse: Warehouse) -> KeyedTable:
    """Return the NOK table: the view's four columns plus the original ``listed`` price."""
    return warehouse.table("item_prices_nok", _SCHEMA, ["id"])


def build_nok_table(warehouse: Warehouse) -> None:
    nok_table(warehouse).replace(_compute_current_rows(warehouse))


def update_nok_table(warehouse: Warehouse) -> DataFrame:
    """Upsert new and changed rows, and return those whose name or NOK price changed.

    ``cause`` is 'new' for a new item, 'item' if its name, listed price or currency changed, and
    'rate' otherwise.
    """
    table = nok_table(warehouse)
    existing_df = table.read().select(
        "id", struct("item", "price", "listed").alias("old")
    )
    joined_df = _compute_current_rows(warehouse).join(existing_df, "id", "left")
    changed_df = checkpoint_rows(
        joined_df.where("NOT old <=> struct(item, price, listed)")
    )
    table.upsert(changed_df.drop("old"))

    cause = (
        when(isnull("old"), "new")
        .when(expr("old.item != item OR old.listed != listed"), "item")
        .otherwise("rate")
    )
    return changed_df.where("NOT (old.item <=> item AND old.price <=> price)").select(
        "id",
        "item",
        col("old.price").alias("old_price"),
        col("price").alias("new_price"),
        cause.alias("cause"),
    )


def _compute_current_rows(warehouse: Warehouse) -> DataFrame:
    return convert_prices_wide(warehouse.prices.read(), warehouse.rates.read()).select(
        "id",
        "item",
        col("price_in_nok").alias("price"),
        col("target_currency").alias("currency"),
        struct("price", "currency").alias("listed"),
    )


def nok_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the NOK table, load rates and prices, then update the table and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    build_nok_table(warehouse)
    response_dfs = dataset.currency_responses, dataset.rate_responses
    run_concurrently(
        spark,
        lambda: refresh_currencies_and_rates(warehouse, *response_dfs),
        lambda: load_prices(warehouse, ChangeFeed.from_records(dataset.price_changes)),
    )
    return update_nok_table(warehouse)
