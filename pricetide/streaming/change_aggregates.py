"""Streaming aggregations over price changes that tolerate out-of-order records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, min_by, struct, window

from pricetide.functions.utc import HOUR, micros_between
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.changes import (
    is_slow,
    newest_first,
    recording_lag,
    parse_valid_changes,
)
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import AggregateJob


class LatestPrices(AggregateJob):
    """Track the latest valid version and the number of valid changes for each item."""

    def __init__(self, warehouse: Warehouse, records: DataFrame):
        latest_version = min_by(struct(*PRICE_COLUMNS[1:]), struct(*newest_first()))
        items = (
            parse_valid_changes(records)
            .groupBy("id")
            .agg(latest_version.alias("newest"), count("*").alias("change_count"))
        )
        result_df = items.select("id", "newest.*", "change_count")
        super().__init__(warehouse, "latest_prices", result_df, ["id"])


class HourlyChangeCounts(AggregateJob):
    """Count changes by UTC hour of ``updated_at`` and currency. Late rows update their window."""

    def __init__(self, warehouse: Warehouse, records: DataFrame):
        hourly_df = (
            parse_valid_changes(records)
            .groupBy(window("updated_at", "1 hour"), "currency")
            .agg(
                count("*").alias("change_count"),
                count_if(is_slow()).alias("slow_count"),
                count_if(recording_lag() < 0).alias("skewed_count"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
            )
        )
        result_df = hourly_df.select(
            col("window.start").alias("window_start"), "*"
        ).drop("window")
        super().__init__(
            warehouse, "hourly_change_counts", result_df, ["window_start", "currency"]
        )


class RepricingSessions(AggregateJob):
    """Sessionize each item's changes, splitting on inactivity gaps longer than ``gap_hours``.

    Changes are grouped into tumbling windows (slots) as long as the gap, so an item's changes in
    one slot always share a session. The stream keeps only each slot's first and last timestamps
    and its count, and slots are merged into sessions on read. A late row can therefore merge two
    sessions without retracting stored rows, and even a hot key has just one row per slot.
    """

    def __init__(self, warehouse: Warehouse, records: DataFrame, gap_hours: int = 48):
        self.gap = gap_hours * HOUR
        slot = window("updated_at", f"{gap_hours} hours")["start"].alias("slot")
        slots = (
            parse_valid_changes(records)
            .groupBy("id", slot)
            .agg(
                F.min("updated_at").alias("first_change"),
                F.max("updated_at").alias("last_change"),
                count("*").alias("changes"),
            )
        )
        super().__init__(
            warehouse, f"repricing_slots_{gap_hours}h", slots, ["id", "slot"]
        )

    def result(self) -> DataFrame:
        item_window = Window.partitionBy("id").orderBy("slot")
        gap_micros = micros_between(
            lag("last_change").over(item_window), "first_change"
        )
        slots = self.table.read().withColumn("starts_session", gap_micros > self.gap)
        sessionized_df = slots.withColumn(
            "session", count_if("starts_session").over(item_window)
        )
        sessions = sessionized_df.groupBy("id", "session").agg(
            F.min("first_change").alias("session_start"),
            F.max("last_change").alias("session_end"),
            F.sum("changes").alias("change_count"),
        )
        return sessions.drop("session")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available streamed changes and return the latest version of each item."""
    records = Dataset(spark, data_dir).stream("price_changes")
    return LatestPrices(Warehouse.fresh(spark), records).drain()


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed changes by hour and currency, including how many were recorded late."""
    records = Dataset(spark, data_dir).stream("price_changes")
    return HourlyChangeCounts(Warehouse.fresh(spark), records).drain()


def stream_repricing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each item's streamed changes into sessions, splitting on gaps longer than 48 hours."""
    records = Dataset(spark, data_dir).stream("price_changes")
    return RepricingSessions(Warehouse.fresh(spark), records).drain()
