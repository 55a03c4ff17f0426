"""Validate the seed tables for a new warehouse, since Parquet does not enforce key constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from pricetide.operators.conversion import with_orphan_flag
from pricetide.schemas import PAIR_COLUMNS, PRICE_COLUMNS, RATE_COLUMNS
from pricetide.sources.dataset import STORED_STATE, Dataset
from pricetide.sources.scratch import measured, create_small_dataframe
from pricetide.sources.warehouse import Warehouse

STARTING_DATA_VIOLATIONS = "starting_data_faults"


def start_from(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Seed the warehouse's missing tables from a dataset if it satisfies all constraints.

    Returns and reports the constraint violations. If there are any, no table is seeded.
    """
    seed_tables = dataset.offered_to(warehouse)
    prices_df, currencies_df, rates_df, _ = (
        (
            dataset.read(name)
            if name in seed_tables
            else create_small_dataframe(dataset.spark, schema)
        )
        for name, schema in STORED_STATE.items()
    )
    reference_df = (
        currencies_df if "currencies" in seed_tables else warehouse.currencies.read()
    )
    violations_df = measured(
        find_constraint_violations(prices_df, currencies_df, rates_df, reference_df)
    )
    if violations_df.isEmpty():
        dataset.seed(warehouse)
    else:
        warehouse.report(STARTING_DATA_VIOLATIONS, violations_df, violations_df.columns)
    return violations_df


def find_constraint_violations(
    prices_df: DataFrame,
    currencies_df: DataFrame,
    rates_df: DataFrame,
    reference_df: DataFrame,
) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, key (``key_1``, ``key_2``) and failed ``rule``.

    The rules are 'repeated_key', 'null_value' in a column other than the symbol, and
    'unknown_code' for a rate whose base or target currency is missing from ``reference_df``.
    """
    rates_df = with_orphan_flag(
        rates_df, measured(reference_df.select("code").distinct())
    )
    return reduce(
        DataFrame.union,
        (
            _find_table_violations(
                "item_prices", prices_df, ["id"], PRICE_COLUMNS, lit(False)
            ),
            _find_table_violations(
                "currencies", currencies_df, ["code"], ["code", "name"], lit(False)
            ),
            _find_table_violations(
                "currency_conversion_rates",
                rates_df,
                PAIR_COLUMNS,
                RATE_COLUMNS,
                col("is_orphan"),
            ),
        ),
    )


def _find_table_violations(
    table_name: str,
    df: DataFrame,
    key: Sequence[str],
    required_columns: Sequence[str],
    is_orphan: Column,
) -> DataFrame:
    def any_null(columns: Sequence[str]) -> Column:
        return reduce(or_, map(isnull, columns))

    counts_df = df.groupBy(*key).agg(
        when(~any_null(key) & (count("*") > 1), count("*")).alias("repeated_key"),
        count_if(any_null(required_columns)).alias("null_value"),
        count_if(is_orphan).alias("unknown_code"),
    )
    second_key = col(key[1]) if len(key) > 1 else lit(None).cast("string")
    return (
        counts_df.unpivot(list(key), None, "rule", "row_count")
        .where("row_count > 0")
        .select(
            lit(table_name).alias("table_name"),
            col(key[0]).alias("key_1"),
            second_key.alias("key_2"),
            "rule",
            "row_count",
        )
    )
