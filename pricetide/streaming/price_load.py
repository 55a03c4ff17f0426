"""Incrementally load prices from change files as they arrive in a folder."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pricetide.plans.checkpoint_log import CheckpointLog
from pricetide.plans.load_rules import (
    DEFAULT_RULES,
    FAILED,
    FileOutcome,
    LoadRules,
    BadDataPolicy,
)
from pricetide.plans.price_load import load_prices
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.change_files import ChangeFolder
from pricetide.sources.scratch import create_small_dataframe
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import StreamJob

LATE_PART = "late_part"


class FailedFileError(Exception):
    """Raised to halt the stream when a change file violates the load rules."""


class PriceLoadStream(StreamJob):
    """Run one price load per micro-batch, processing new files in name order.

    A failed file terminates the stream with an error, so Spark does not commit its micro-batch.
    A restart replays that micro-batch, skips files already in the checkpoint log, and continues
    once the failed file has been fixed in place or removed. With ``parts``, a part that arrives
    after the rest of its file fails in the same way.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        rules: LoadRules = DEFAULT_RULES,
        parts: bool = False,
    ):
        self.folder = ChangeFolder(warehouse.spark, folder, parts)
        super().__init__(warehouse, "price_load", self.folder.stream())
        self.rules = rules
        self.log = CheckpointLog(warehouse.checkpoints)
        self.arrivals = warehouse.log(
            "price_load_arrivals", "file_name string, batch_id bigint"
        )
        self.halted_at: FileOutcome | None = None

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        self.warehouse.prices.create_if_absent()
        self.log.open()
        return super().start(trigger_interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        feed = self.folder.feed_of(batch_df)
        late_files = (
            self._arrived_before(feed.names, batch_id) if self.folder.parts else set()
        )
        applied_files = self.log.applied_among(feed.names) - late_files
        feed = replace(
            feed,
            names=[name for name in feed.names if name not in applied_files],
            defects=dict.fromkeys(late_files, LATE_PART) | feed.defects,
        )
        failures = load_prices(self.warehouse, feed, self.rules).having(FAILED)
        if failures and self.rules.on_bad_data == BadDataPolicy.STOP:
            self.halted_at = failures[0]
            raise FailedFileError(f"{failures[0].file_name}: {failures[0].reason}")

    def drain(self) -> DataFrame:
        """Load available files, stopping if one fails (``halted_at``), and return the prices."""
        self.halted_at = None
        try:
            return super().drain()
        except StreamingQueryException:
            if self.halted_at is None:
                raise
            return self.result()

    def result(self) -> DataFrame:
        return self.warehouse.prices.read().select(*PRICE_COLUMNS)

    def _arrived_before(self, file_names: Sequence[str], batch_id: int) -> set[str]:
        """Record this micro-batch's files and return those with parts in an earlier micro-batch."""
        rows = ({"file_name": name, "batch_id": batch_id} for name in file_names)
        arrivals_df = create_small_dataframe(
            self.warehouse.spark, self.arrivals.schema, rows
        )
        self.arrivals.append_batch(arrivals_df.coalesce(1), batch_id)
        previous_df = self.arrivals.read().where(col("batch_id") < batch_id)
        return {
            row.file_name
            for row in arrivals_df.join(previous_df, "file_name", "left_semi").collect()
        }
