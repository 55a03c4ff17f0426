"""Consistency checks for quotes that pass validation but contradict other quotes."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by, struct, when

from pricetide.functions import rate_matrix
from pricetide.operators.timeline import Timeline
from pricetide.schemas import PAIR_COLUMNS, RATES
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import (
    QUOTE_ORDER,
    extract_quotes,
    build_run_rate_matrices,
)


def find_inverse_mismatches(
    responses: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Find pairs whose latest forward and backward quotes within a run are not reciprocal."""
    base = col("base_currency")
    target = col("target_currency")

    def get_latest_rate(condition: Column) -> Column:
        return max_by("exchange_rate", when(condition, struct(*QUOTE_ORDER)))

    pair_key = least(*PAIR_COLUMNS).alias("currency_a"), greatest(*PAIR_COLUMNS).alias(
        "currency_b"
    )
    pairs = (
        extract_quotes(responses)
        .groupBy("run_id", *pair_key)
        .agg(
            get_latest_rate(base < target).alias("forward_rate"),
            get_latest_rate(base > target).alias("backward_rate"),
        )
    )
    product = col("forward_rate").cast("double") * col("backward_rate").cast("double")
    return pairs.withColumn("round_trip", product).where(
        F.abs(col("round_trip") - 1) > tolerance
    )


def find_triangle_mismatches(
    responses: DataFrame, tolerance: float = 0.01, min_routes: int = 3
) -> DataFrame:
    """Find quotes that deviate from the median of their cross rates via third currencies.

    Routes are computed in memory, one run's rate matrix at a time, and never materialized as rows.
    """

    def find_outliers(matrix: pa.Table) -> pa.Table:
        _, base, target = rate_matrix.encode_currency_codes(matrix)
        rate = matrix["exchange_rate"].cast(pa.float64()).to_numpy()
        cross_rate, route_count = rate_matrix.median_cross_rates(base, target, rate)
        is_outlier = (route_count >= min_routes) & (
            abs(rate - cross_rate) > tolerance * cross_rate
        )
        enriched = matrix.append_column("cross_rate", [cross_rate]).append_column(
            "route_count", [route_count]
        )
        return enriched.filter(is_outlier)

    schema = f"run_id bigint, {RATES}, cross_rate double, route_count bigint"
    return (
        build_run_rate_matrices(responses)
        .groupBy("run_id")
        .applyInArrow(find_outliers, schema)
    )


def find_spikes(responses: DataFrame) -> DataFrame:
    """Find quotes more than double, or less than half, both adjacent quotes for the same pair."""
    rate = col("exchange_rate")
    quotes = extract_quotes(responses).select(
        "response_id", "target_currency", "base_currency", "fetched_at", rate
    )
    timeline = Timeline.of(quotes, PAIR_COLUMNS, QUOTE_ORDER)
    with_adjacent = (
        timeline.with_previous("previous_rate", rate).with_next("next_rate", rate).rows
    )
    return with_adjacent.where(
        "(exchange_rate > 2 * previous_rate AND exchange_rate > 2 * next_rate)"
        " OR (2 * exchange_rate < previous_rate AND 2 * exchange_rate < next_rate)"
    )


def rate_inverse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forward and backward rates in a run whose product differs from 1 by over 0.1%."""
    return find_inverse_mismatches(Dataset(spark, data_dir).rate_responses)


def rate_triangle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rates more than 1% from the median cross rate via at least three other currencies."""
    return find_triangle_mismatches(Dataset(spark, data_dir).rate_responses)


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report isolated quotes that deviate sharply from both the previous and the next quote."""
    return find_spikes(Dataset(spark, data_dir).rate_responses)
