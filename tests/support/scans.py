"""Instrumentation for counting the lines that jobs scan."""

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from pricetide.sources import csv_files


def count_csv_lines(spark: SparkSession, monkeypatch) -> Accumulator:
    """Patch the CSV reader and return an accumulator counting every line that tasks read."""
    line_count = spark.sparkContext.accumulator(0)
    original_located = csv_files._located

    def count_rows(batches):
        for batch in batches:
            line_count.add(len(batch))
            yield batch

    def instrument_scan(scan_df: DataFrame) -> DataFrame:
        lines_df = original_located(scan_df)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(csv_files, "_located", instrument_scan)
    return line_count
