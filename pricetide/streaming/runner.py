"""Base classes and helpers for streaming jobs.

Jobs do not use watermarks because they must not drop late rows. Each job checkpoints to the
warehouse and writes idempotently, so it resumes after a stop or crash without losing or
duplicating rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources.scratch import scratch_scope
from pricetide.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for streaming jobs that write their output with ``foreachBatch``."""

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str, stream: DataFrame):
        self.warehouse = warehouse
        self.name = name
        self.stream = stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. After a crash, this is called again with the same batch and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.foreachBatch(scratch_scope()(self.write_batch))
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.path(f"streams/{self.name}"))
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """Upsert the updated groups of a streaming aggregation into a table.

    Spark partially aggregates within each task before accessing the state store, so a hot key
    costs one state update per micro-batch.
    """

    output_mode = "update"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        aggregated_df: DataFrame,
        key: Sequence[str],
    ):
        super().__init__(warehouse, name, aggregated_df)
        self.table = warehouse.table(name, aggregated_df.schema, key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes. Spark recomputes any lost partitions."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()


def build_day_partition_filter(batch_df: DataFrame, day_column: str) -> Column:
    """Build a partition filter for the batch's days. Distinct days are few enough to collect."""
    return col(day_column).isin(
        [row[0] for row in batch_df.select(day_column).distinct().collect()]
    )
