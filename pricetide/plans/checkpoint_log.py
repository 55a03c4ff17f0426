"""Append-only checkpoint log of watermarks. In Python, watermarks are epoch microseconds."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    max_by,
    struct,
    unix_micros,
    when,
)

from pricetide.operators.timeline import Timeline
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import create_small_dataframe
from pricetide.sources.tables import AppendTable

# The price load's pipeline name, and the default watermark for a pipeline with no log entries.
PRICE_LOAD_NAME = "item_prices_ingestion"
INITIAL_WATERMARK = (
    int(datetime.fromisoformat("1900-01-01T00:01:00+00:00").timestamp()) * 1_000_000
)
WRITE_ORDER = ("updated_at", "id")


class LogHead(NamedTuple):
    """The log's maximum id, plus the watermark and write time of one pipeline's latest entry."""

    last_id: int | None
    mark: int | None
    written_at: int | None


def get_log_head(entries: DataFrame, load_name: str = PRICE_LOAD_NAME) -> LogHead:
    """Return the log head, using the last entry written even if it rewound the watermark."""
    write_order = when(col("pipeline_name") == load_name, struct(*WRITE_ORDER))
    latest = max_by("last_system_timestamp", write_order), max_by(
        "updated_at", write_order
    )
    return LogHead(*entries.agg(F.max("id"), *map(unix_micros, latest)).first())


def get_stored_watermark(entries: DataFrame, load_name: str = PRICE_LOAD_NAME) -> int:
    """Return the watermark that a load would resume from."""
    watermark = get_log_head(entries, load_name).mark
    return INITIAL_WATERMARK if watermark is None else watermark


class CheckpointLog:
    """Reads and appends checkpoint log entries for a single pipeline."""

    def __init__(self, table: AppendTable, load_name: str = PRICE_LOAD_NAME):
        self.table = table
        self.load_name = load_name

    def open(self) -> LogHead:
        """Return the log head, first writing the initial watermark if this load has never run."""
        head = get_log_head(self.table.read(), self.load_name)
        if head.mark is None:
            self.append(head, [(None, INITIAL_WATERMARK)])
            head = get_log_head(self.table.read(), self.load_name)
        return head

    def append(
        self, head: LogHead, checkpoints: Sequence[tuple[str | None, int]]
    ) -> None:
        """Append an entry per ``(file_name, watermark)`` in a single write, with sequential ids."""
        rows = (
            {
                "id": entry_id,
                "pipeline_name": self.load_name,
                "last_system_timestamp": watermark,
                "updated_at": head.written_at,
                "file_name": file_name,
            }
            for entry_id, (file_name, watermark) in enumerate(
                checkpoints, start=(head.last_id or 0) + 1
            )
        )
        # Guard against clock skew: new entries must not sort before the previous writer's.
        written_at = greatest("updated_at", current_timestamp())
        entries = create_small_dataframe(self.table.spark, self.table.schema, rows)
        self.table.append(entries.withColumn("updated_at", written_at).coalesce(1))

    def entries(self) -> DataFrame:
        return self.table.read().where(col("pipeline_name") == self.load_name)

    def applied_among(self, file_names: Sequence[str]) -> set[str]:
        """Return the subset of ``file_names`` already recorded in the log."""
        logged_files = (
            self.entries().where(col("file_name").isin(*file_names)).select("file_name")
        )
        return {row.file_name for row in logged_files.distinct().collect()}


def summarize_log(entries: DataFrame) -> DataFrame:
    """Return each pipeline's latest entry, maximum watermark, entry count and rewind count."""
    watermark = col("last_system_timestamp")
    timeline = Timeline.of(entries, ["pipeline_name"], WRITE_ORDER).with_previous(
        "before", watermark
    )
    summary = timeline.rows.groupBy("pipeline_name").agg(
        max_by(struct("id", watermark, "updated_at"), struct(*WRITE_ORDER)).alias(
            "last"
        ),
        F.max(watermark).alias("greatest_mark"),
        count("*").alias("entry_count"),
        count_if(watermark < col("before")).alias("rewind_count"),
    )
    return summary.select(
        "pipeline_name", "last.*", "greatest_mark", "entry_count", "rewind_count"
    )


def latest_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pipeline's current watermark and how many times it was rewound."""
    return summarize_log(Dataset(spark, data_dir).checkpoints)
