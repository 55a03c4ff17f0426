"""Upsert streaming rate responses into the rate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from pricetide.operators.conversion import with_orphan_flag
from pricetide.operators.keyed import last_per_key, filter_new_or_updated_rows
from pricetide.schemas import PAIR_COLUMNS, RATE_COLUMNS
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import (
    QUOTE_ORDER,
    parse_rate_entries,
    filter_rejected,
    filter_valid,
)
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import StreamJob, cached


class LiveRates(StreamJob):
    """Upsert the latest quote for each currency pair into the warehouse's rate table.

    Invalid rates and rates with a code missing from the currency table are rejected individually,
    regardless of their run. The table tracks which quote each rate came from, so older quotes that
    arrive late are ignored.
    """

    def __init__(self, warehouse: Warehouse, responses: DataFrame):
        super().__init__(
            warehouse, "live_rates", parse_rate_entries(responses).drop("run_id")
        )
        self.table = warehouse.rates
        self.rejects = warehouse.log(f"{self.name}_rejected", self.stream.schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            reject_orphans(batch_df, self.warehouse.currencies.read())
        ) as entries_df:
            self.rejects.append_batch(filter_rejected(entries_df), batch_id)
            latest_df = last_per_key(
                filter_valid(entries_df), PAIR_COLUMNS, QUOTE_ORDER
            )
            self.table.upsert(
                filter_new_or_updated_rows(
                    latest_df, self.table.read(), PAIR_COLUMNS, QUOTE_ORDER
                )
            )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *RATE_COLUMNS, col("fetched_at").alias("quoted_at")
        )


def reject_orphans(entries_df: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Mark otherwise valid entries as 'unknown_code' if the base or target currency is unknown."""
    reason = coalesce("reject_reason", when(col("is_orphan"), "unknown_code"))
    flagged_df = with_orphan_flag(entries_df, currencies_df.select("code"))
    return flagged_df.withColumn("reject_reason", reason).drop("is_orphan")


def stream_rate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available rate responses and return the rate table."""
    dataset = Dataset(spark, data_dir)
    return LiveRates(
        dataset.fresh_warehouse(), dataset.stream("rate_responses")
    ).drain()
