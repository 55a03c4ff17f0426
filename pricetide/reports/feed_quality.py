"""Data quality reports on invalid values and duplicates in the raw change records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from pricetide.functions.fields import first_bad_field, is_blank
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.changes import parse_changes, with_raw_fields
from pricetide.sources.dataset import Dataset


def parse_with_first_invalid_field(records: DataFrame) -> DataFrame:
    """Parse each record and add the name of its first blank or unparseable field."""
    bad_field = first_bad_field().alias("bad_field")
    return parse_changes(records).select("line_id", *PRICE_COLUMNS, bad_field)


def count_field_errors(records: DataFrame) -> DataFrame:
    """Count blank and unparseable values per file and column, and find the first invalid line."""

    def build_column_stats(column_name: str) -> Column:
        blank = is_blank(col("raw")[column_name])
        invalid = isnull(column_name)
        return struct(
            lit(column_name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(blank).alias("blank_rows"),
            count_if(invalid & ~blank).alias("unreadable_rows"),
            F.min(when(invalid, col("line_id"))).alias("first_bad_line_id"),
        )

    by_file = parse_changes(with_raw_fields(records)).groupBy("file_name")
    file_stats = by_file.agg(
        array(*map(build_column_stats, PRICE_COLUMNS)).alias("tallies")
    )
    return file_stats.select("file_name", inline("tallies"))


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find duplicate ids within each file. A ``variant_count`` of 1 means exact duplicates."""
    records_with_id = parse_changes(records, "id").where("id IS NOT NULL")
    variants = records_with_id.groupBy(
        "file_name", "id", _digest(*PRICE_COLUMNS[1:])
    ).agg(
        count("*").alias("copies"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    key_stats = variants.groupBy("file_name", "id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variant_count"),
        F.min("first").alias("first_line_id"),
        F.max("last").alias("last_line_id"),
    )
    return key_stats.where("row_count > 1")


def compute_file_overlap(records: DataFrame) -> DataFrame:
    """Count each file's rows that first appeared in an earlier file, grouped by ``origin_file``.

    Duplicates are pre-aggregated per file, so window partition size is bounded by the file count.
    """
    record_counts = records.groupBy(
        _digest(*PRICE_COLUMNS).alias("record"), "file_name"
    ).count()
    origin_file = F.min("file_name").over(Window.partitionBy("record"))
    overlaps = (
        record_counts.withColumn("origin_file", origin_file)
        .groupBy("file_name", "origin_file")
        .agg(F.sum("count").alias("resent_rows"))
    )
    share = col("resent_rows") / F.sum("resent_rows").over(
        Window.partitionBy("file_name")
    )
    return overlaps.withColumn("resent_share", share).where("origin_file < file_name")


def _digest(*fields: str) -> Column:
    """Hash string fields to 32 bytes to reduce shuffle size, treating nulls as empty strings."""
    values = array(*(coalesce(name, lit("")) for name in fields))
    return unhex(sha2(to_json(values), 256))


def price_field_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse change rows into canonical ids, prices to the cent and timestamps.

    Each row also reports its first invalid field.
    """
    return parse_with_first_invalid_field(Dataset(spark, data_dir).price_changes)


def price_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unparseable values in each required column of each change file."""
    return count_field_errors(Dataset(spark, data_dir).price_changes)


def price_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids that occur more than once within a change file."""
    return find_duplicate_keys(Dataset(spark, data_dir).price_changes)


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change files that fully or partially duplicate earlier files."""
    return compute_file_overlap(Dataset(spark, data_dir).price_changes)
