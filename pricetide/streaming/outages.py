"""Detect outages and recoveries of the exchange-rate service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from pricetide.operators.keyed import last_per_key
from pricetide.operators.timeline import Timeline
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import QUOTE_ORDER, validate_responses
from pricetide.sources.scratch import checkpoint_rows
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import StreamJob, cached

_POSITION_TYPE = "struct<fetched_at: timestamp, response_id: bigint>"
_SERIES_SCHEMA = (
    f"base_currency string, first_failure {_POSITION_TYPE}, last_failed_at timestamp, "
    f"failure_count bigint, recovery {_POSITION_TYPE}, last_seen {_POSITION_TYPE}"
)
_OUTAGES_SCHEMA = (
    "first_response_id bigint, base_currency string, started_at timestamp, "
    "last_failed_at timestamp, failure_count bigint, recovered_at timestamp"
)


class FetchOutages(StreamJob):
    """Track each series of at least ``min_failures`` consecutive failures per base currency.

    The only state kept between micro-batches is the latest series for each base currency. Rows
    within a micro-batch may be in any order, but micro-batches must be ordered by ``fetched_at``
    and ``response_id``. A response older than the last one seen for its base currency is written
    to ``out_of_order``.
    """

    def __init__(
        self, warehouse: Warehouse, responses: DataFrame, min_failures: int = 3
    ):
        failed = isnotnull("failure").alias("failed")
        status_df = validate_responses(responses).select(
            "base_currency", *QUOTE_ORDER, failed
        )
        super().__init__(warehouse, "fetch_outages", status_df)
        self.min_failures = min_failures
        self.outages = warehouse.table(
            self.name, _OUTAGES_SCHEMA, ["first_response_id"]
        )
        self.out_of_order = warehouse.log(f"{self.name}_out_of_order", status_df.schema)
        self._last_series = warehouse.log(f"{self.name}_last_series", _SERIES_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._last_series.read_batch(batch_id - 1)
        with cached(batch_df):
            joined_df = batch_df.join(
                state_df.select("base_currency", "last_seen"), "base_currency", "left"
            )
            is_late = coalesce(struct(*QUOTE_ORDER) <= col("last_seen"), lit(False))
            if batch_id:
                self.out_of_order.append_batch(joined_df.where(is_late), batch_id)
            series_df = checkpoint_rows(
                group_consecutive_failures(joined_df.where(~is_late), state_df)
            )
        outages_df = series_df.where(
            col("failure_count") >= self.min_failures
        ).withColumns(
            {
                "first_response_id": col("first_failure.response_id"),
                "started_at": col("first_failure.fetched_at"),
                "recovered_at": col("recovery.fetched_at"),
            }
        )
        self.outages.upsert(outages_df)
        latest_df = last_per_key(series_df, ["base_currency"], ["last_seen"])
        self._last_series.append_batch(latest_df, batch_id)

    def result(self) -> DataFrame:
        return self.outages.read()


def group_consecutive_failures(responses: DataFrame, state_df: DataFrame) -> DataFrame:
    """Group each base currency's failures by the next successful response (``recovery``).

    Each response starts as a single-row series and is merged with the earlier series in
    ``state_df`` that it continues. An open series has no recovery; a success that follows no
    failure has a failure count of zero.
    """
    position = struct(*QUOTE_ORDER)
    failed = col("failed")
    new_series_df = responses.select(
        "base_currency",
        when(failed, position).alias("first_failure"),
        when(failed, col("fetched_at")).alias("last_failed_at"),
        failed.cast("bigint").alias("failure_count"),
        when(~failed, position).alias("recovery"),
        position.alias("last_seen"),
    )
    timeline = Timeline.of(
        new_series_df.unionByName(state_df), ["base_currency"], ["last_seen"]
    )
    with_next_success_df = timeline.with_next("next_success", col("recovery")).rows
    recovery = coalesce("recovery", "next_success").alias("recovery")
    return with_next_success_df.groupBy("base_currency", recovery).agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failure_count").alias("failure_count"),
        F.max("last_seen").alias("last_seen"),
    )


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods with at least three consecutive failed rate requests for a base currency."""
    # The table's files may be in any order, so read the whole backlog as one micro-batch.
    responses = Dataset(spark, data_dir).stream("rate_responses", batch_bytes=None)
    return FetchOutages(Warehouse.fresh(spark), responses).drain()
