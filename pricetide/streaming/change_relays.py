"""Forward valid price changes downstream as they arrive and quarantine invalid ones."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pricetide.functions.fields import is_sound
from pricetide.functions.utc import utc_date
from pricetide.operators.conversion import with_converted_price
from pricetide.operators.keyed import narrowed_to
from pricetide.schemas import (
    MONEY_TYPE,
    PRICE_TYPE,
    PRICE_CHANGES,
    PRICE_COLUMNS,
    PRICES,
)
from pricetide.sources.changes import parse_changes, get_invalid_rows, with_raw_fields
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import StreamJob, cached, build_day_partition_filter


class _Relay(StreamJob):
    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        records: DataFrame,
        schema: str,
        day: str | None = None,
    ):
        typed_df = parse_changes(with_raw_fields(records))
        raw_if_invalid = when(~is_sound(), col("raw"))
        super().__init__(warehouse, name, typed_df.withColumn("raw", raw_if_invalid))
        self.output = warehouse.log(name, schema, day)
        self.set_aside = warehouse.log(
            f"{name}_unsound", f"{PRICE_CHANGES}, reason string"
        )

    @abstractmethod
    def relayed(self, changes: DataFrame) -> DataFrame:
        """Transform a micro-batch's valid changes into the rows to append."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.set_aside.append_batch(get_invalid_rows(batch_df), batch_id)
            self.output.append_batch(self.relayed(batch_df.where(is_sound())), batch_id)


class DistinctChanges(_Relay):
    """Deduplicate changes on their seven typed columns, however far apart duplicates arrive.

    Batches are checked against the output table, since a state store would hold a second copy of
    every change. Duplicates share ``recorded_on``, so a micro-batch scans only those partitions.
    """

    def __init__(self, warehouse: Warehouse, records: DataFrame):
        schema = f"{PRICES}, recorded_on date"
        super().__init__(
            warehouse, "distinct_changes", records, schema, day="recorded_on"
        )

    def relayed(self, changes: DataFrame) -> DataFrame:
        incoming_df = changes.select(
            *PRICE_COLUMNS, utc_date("system_timestamp").alias("recorded_on")
        )
        if not self.output.exists():
            return incoming_df.distinct()
        pruned_df = self.output.read().where(
            build_day_partition_filter(incoming_df, "recorded_on")
        )
        existing_df = narrowed_to(
            pruned_df, incoming_df, PRICE_COLUMNS, incoming_df.count()
        )
        return incoming_df.distinct().join(
            existing_df, incoming_df.columns, "left_anti"
        )

    def result(self) -> DataFrame:
        return self.output.read().select(*PRICE_COLUMNS)


class NokConversion(_Relay):
    """Add a NOK price to each change, using the warehouse's rates at processing time."""

    def __init__(self, warehouse: Warehouse, records: DataFrame):
        schema = (
            f"line_id bigint, id string, price {PRICE_TYPE}, currency string, "
            f"system_timestamp timestamp, price_in_nok {MONEY_TYPE}"
        )
        super().__init__(warehouse, "converted_changes", records, schema)

    def relayed(self, changes: DataFrame) -> DataFrame:
        return with_converted_price(changes, self.warehouse.rates.read())

    def result(self) -> DataFrame:
        return self.output.read()


def stream_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price change stream, whose source redelivers rows and files."""
    records = Dataset(spark, data_dir).stream("price_changes")
    return DistinctChanges(Warehouse.fresh(spark), records).drain()


def stream_nok_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streamed price changes to NOK at the stored rates."""
    dataset = Dataset(spark, data_dir)
    return NokConversion(
        dataset.fresh_warehouse(), dataset.stream("price_changes")
    ).drain()
