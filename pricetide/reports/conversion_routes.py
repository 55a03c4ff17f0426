"""Currency conversion via inverse rates and intermediate currencies when no direct rate exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from pricetide.operators.keyed import first_per_key
from pricetide.schemas import NOK
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows, measured, create_small_dataframe


def build_conversion_edges(rates: DataFrame) -> DataFrame:
    """Build directed edges from ``currency`` to ``next``, preferring stored rates to inverses."""
    valid_rates = rates.where("exchange_rate > 0 AND base_currency != target_currency")
    both_directions = expr(
        "stack(2, base_currency, target_currency, false, double(exchange_rate),"
        " target_currency, base_currency, true, 1 / double(exchange_rate))"
    )
    edges = valid_rates.select(
        both_directions.alias("currency", "next", "is_inverse", "rate")
    )
    return first_per_key(edges, ["currency", "next"], ["is_inverse"]).drop("is_inverse")


def find_shortest_routes(rates: DataFrame, target: str = NOK) -> DataFrame:
    """Find the shortest conversion route for each currency that can reach ``target``.

    Runs a breadth-first search from the target and returns ``hop_count``, ``route`` and the
    cumulative conversion ``factor``. Ties are broken by the smallest currency code at each hop.
    """
    edges = checkpoint_rows(build_conversion_edges(rates))
    schema = "currency string, hop_count int, route string, factor double"
    seed_row = {"currency": target, "hop_count": 0, "route": target, "factor": 1.0}
    routes = frontier = create_small_dataframe(rates.sparkSession, schema, [seed_row])
    while not frontier.isEmpty():
        candidates = edges.join(frontier.withColumnRenamed("currency", "next"), "next")
        unvisited = candidates.join(routes, "currency", "left_anti")
        frontier = measured(
            first_per_key(unvisited, ["currency"], ["next"]).select(
                "currency",
                (col("hop_count") + 1).alias("hop_count"),
                concat_ws(">", "currency", "route").alias("route"),
                (col("rate") * col("factor")).alias("factor"),
            )
        )
        routes = routes.unionByName(frontier)
    return routes


def convert_prices_by_route(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each item's conversion route and unrounded NOK price, or nulls if no route exists."""
    converted_price = col("price").cast("double") * col("factor")
    return prices.join(find_shortest_routes(rates), "currency", "left").select(
        "id", "currency", "hop_count", "route", converted_price.alias("price_in_nok")
    )


def prices_by_conversion_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored prices to NOK using the shortest available chain of exchange rates."""
    dataset = Dataset(spark, data_dir)
    return convert_prices_by_route(dataset.prices, dataset.rates)
