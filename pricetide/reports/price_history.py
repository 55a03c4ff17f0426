"""Reconstruct the price history that the load overwrites.

No watermark is applied. An item's versions are its stored row and all of its valid changes,
ordered by ``system_timestamp``. Ties are resolved in favour of the stored row, then the earliest
change in feed order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    exp,
    expr,
    isnotnull,
    lag,
    min_by,
    struct,
    when,
    zeroifnull,
)

from pricetide.functions.utc import utc_week
from pricetide.operators.balances import compute_daily_balances
from pricetide.operators.keyed import first_per_key
from pricetide.operators.periods import collapse_into_periods
from pricetide.operators.timeline import Timeline
from pricetide.sources.changes import FEED_ORDER, newest_first, build_price_versions
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows
from pricetide.sources.warehouse import Warehouse


def deduplicate_versions(versions: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate by ``id`` and ``system_timestamp``, returning the key and ``value_cols``."""
    key_cols = ["id", "system_timestamp"]
    projected = versions.select(*key_cols, *value_cols, *FEED_ORDER)
    return first_per_key(projected, key_cols, FEED_ORDER).drop(*FEED_ORDER)


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build each item's validity periods (SCD Type 2), tracking name, price and currency."""
    value_cols = ("item", "price", "currency")
    return collapse_into_periods(
        deduplicate_versions(versions, *value_cols),
        ["id"],
        ["system_timestamp"],
        value_cols,
    )


def find_price_jumps(versions: DataFrame) -> DataFrame:
    """Find versions that at least double or halve a positive price in the same currency."""
    timeline = Timeline.of(
        deduplicate_versions(versions, "price", "currency"),
        ["id"],
        ["system_timestamp"],
    )
    transitions = timeline.with_previous("old", struct("price", "currency")).rows
    jumps = transitions.where("currency = old.currency AND old.price > 0").where(
        "price >= 2 * old.price OR 2 * price <= old.price"
    )
    return jumps.select(
        "id",
        "system_timestamp",
        "currency",
        col("old.price").alias("old_price"),
        col("price").alias("new_price"),
        when(col("price") > col("old.price"), "up")
        .otherwise("down")
        .alias("direction"),
    )


def compute_period_closes(
    versions: DataFrame, period_start: Callable[[str], Column]
) -> DataFrame:
    """Return each item's price and currency before (``old``) and after (``new``) each period.

    Only periods in which the item has a version are included. ``period_start`` maps a timestamp
    to the first ``day`` of its period. Versions are pre-aggregated to one row per period, so
    window partition size is bounded by the number of periods, even for hot keys.
    """
    closes = versions.groupBy("id", period_start("system_timestamp").alias("day")).agg(
        min_by(struct("price", "currency"), struct(*newest_first())).alias("new"),
        bool_or(isnotnull("line_id")).alias("has_change"),
    )
    return closes.withColumn(
        "old", lag("new").over(Window.partitionBy("id").orderBy("day"))
    )


def compute_chained_index(versions: DataFrame) -> DataFrame:
    """Compute a weekly chained geometric price index per currency, for weeks with a change.

    An item is matched in a week if its opening and closing prices are positive and in the same
    currency. Unchanged items also match, but are tracked by a running count rather than
    materialized as rows. A currency's count is incremented the week after an item gains a positive
    price in it, and decremented in the week the item loses it. The cost therefore scales with the
    number of changes rather than items times weeks.
    """
    deltas = checkpoint_rows(
        _compute_index_deltas(compute_period_closes(versions, utc_week))
    )
    weeks = deltas.where("has_change").select("day").distinct()
    matched_counts = compute_daily_balances(
        weeks, deltas, ["currency"], ["matched_items"]
    )
    mean_log_ratio = zeroifnull("log_ratio") / col("matched_items")
    cumulative_window = Window.partitionBy("currency").orderBy("day")
    return (
        matched_counts.where("matched_items > 0")
        .join(
            deltas.select("currency", "day", "log_ratio"), ["currency", "day"], "left"
        )
        .select(
            "currency",
            col("day").alias("week_start"),
            "matched_items",
            exp(mean_log_ratio).alias("price_ratio"),
            (100 * exp(F.sum(mean_log_ratio).over(cumulative_window))).alias(
                "price_index"
            ),
        )
    )


def _compute_index_deltas(closes: DataFrame) -> DataFrame:
    """Compute the matched item count delta and sum of log price ratios per currency and week."""
    is_matched = expr(
        "old.currency <=> new.currency AND old.price > 0 AND new.price > 0"
    )
    stacked_deltas = expr("""stack(3,
            new.currency, day, 0, if(matched, ln(double(new.price) / old.price), null), has_change,
            old.currency, day, if(NOT matched AND old.price > 0, -1, 0), null, false,
            new.currency, day + 7, if(NOT matched AND new.price > 0, 1, 0), null, false
        )""").alias("currency", "day", "items", "log_ratio", "has_change")
    item_deltas = closes.withColumn("matched", is_matched).select(stacked_deltas)
    return (
        item_deltas.where("currency IS NOT NULL")
        .groupBy("currency", "day")
        .agg(
            F.sum("items").alias("matched_items"),
            F.sum("log_ratio").alias("log_ratio"),
            bool_or("has_change").alias("has_change"),
        )
    )


def read_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return build_price_versions(dataset.prices, dataset.price_changes)


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the history of each item's name, price and currency."""
    history = build_validity_periods(read_price_versions(spark, data_dir))
    return Warehouse.fresh(spark).store(
        "item_price_history", history, ["id", "period_no"]
    )


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price changes large enough to suggest data entry errors."""
    return find_price_jumps(read_price_versions(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly price index per currency, with a base value of 100."""
    return compute_chained_index(read_price_versions(spark, data_dir))
