"""Join the price change stream with the rate response stream."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.money import convert_price
from pricetide.functions.utc import utc_date
from pricetide.operators.keyed import last_per_key, filter_new_or_updated_rows
from pricetide.reports.rate_history import get_dated_quotes
from pricetide.schemas import MONEY_TYPE, PRICE_TYPE, RATE_TYPE
from pricetide.sources.changes import parse_valid_changes
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import QUOTE_ORDER
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import StreamJob, cached, build_day_partition_filter

_CURRENCY_DAY_KEY = ["currency", "day"]
_CHANGE_COLUMNS = ["line_id", "id", "price", *_CURRENCY_DAY_KEY]
_BOOKINGS_SCHEMA = (
    f"line_id bigint, id string, price {PRICE_TYPE}, currency string, day date, "
    f"exchange_rate {RATE_TYPE}, price_in_nok {MONEY_TYPE}"
)


class Bookings(StreamJob):
    """Book each valid change at the closing NOK rate for the UTC date of its ``updated_at``.

    Either stream may run ahead, and any later quote may become the closing rate. Spark's
    stream-stream join cannot update emitted rows, and needs a watermark to emit unmatched ones.
    Each change is therefore booked immediately at the latest known rate for its day and recomputed
    when that rate changes. Bookings are partitioned by day, so only affected partitions are reread.
    """

    def __init__(self, warehouse: Warehouse, records: DataFrame, responses: DataFrame):
        changes = (
            parse_valid_changes(records)
            .withColumn("day", utc_date("updated_at"))
            .select(*_CHANGE_COLUMNS)
        )
        quotes = get_dated_quotes(responses)
        combined_df = changes.unionByName(quotes, allowMissingColumns=True)
        super().__init__(warehouse, "bookings", combined_df)
        self.bookings = warehouse.table(
            self.name, _BOOKINGS_SCHEMA, ["day", "line_id"], day="day"
        )
        self.closes = warehouse.table("booking_rates", quotes.schema, _CURRENCY_DAY_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quotes = batch_df.where("response_id IS NOT NULL").select(
                *self.closes.schema.names
            )
            booking_dfs = []
            if not quotes.isEmpty():
                latest_quotes = last_per_key(quotes, _CURRENCY_DAY_KEY, QUOTE_ORDER)
                self.closes.upsert(
                    filter_new_or_updated_rows(
                        latest_quotes,
                        self.closes.read(),
                        _CURRENCY_DAY_KEY,
                        QUOTE_ORDER,
                    )
                )
                booking_dfs.append(self.revised(quotes))
            booking_dfs.append(
                self._booked(
                    batch_df.where("line_id IS NOT NULL").select(*_CHANGE_COLUMNS)
                )
            )
            self.bookings.upsert(reduce(DataFrame.unionByName, booking_dfs))

    def revised(self, quotes: DataFrame) -> DataFrame:
        """Recompute existing bookings for the quotes' dates and return those whose rate changed."""
        existing_df = self.bookings.read().where(
            build_day_partition_filter(quotes, "day")
        )
        recomputed_df = self._booked(
            existing_df.select(
                *_CHANGE_COLUMNS, col("exchange_rate").alias("booked_at")
            )
        )
        return recomputed_df.where("NOT booked_at <=> exchange_rate").drop("booked_at")

    def _booked(self, changes: DataFrame) -> DataFrame:
        closing_rates = self.closes.read().select(*_CURRENCY_DAY_KEY, "exchange_rate")
        return changes.join(closing_rates, _CURRENCY_DAY_KEY, "left").withColumn(
            "price_in_nok", convert_price()
        )

    def result(self) -> DataFrame:
        booking_date = col("day").alias("booking_date")
        return self.bookings.read().select(
            "line_id", "id", booking_date, "exchange_rate", "price_in_nok"
        )


def stream_price_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book each streamed change at its day's closing NOK rate from the response stream."""
    dataset = Dataset(spark, data_dir)
    streams = dataset.stream("price_changes"), dataset.stream("rate_responses")
    return Bookings(Warehouse.fresh(spark), *streams).drain()
