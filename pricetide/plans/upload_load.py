"""Validate and load manually uploaded change files, all-or-nothing per file, with no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    sha2,
    unhex,
    when,
)

from pricetide.functions.fields import is_sound
from pricetide.operators.skew import lookup_join
from pricetide.plans.price_load import merge_prices
from pricetide.schemas import PRICE_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows, measured
from pricetide.sources.uploads import scan_uploads, with_header_check
from pricetide.sources.warehouse import Warehouse

QUARANTINED_UPLOADS = "quarantined_uploads"
WRONG_HEADERS = "uploads_with_wrong_header"


def read_uploads(warehouse: Warehouse, uploads_df: DataFrame) -> DataFrame:
    """Return typed records from uploads with a valid header, and report the other uploads."""
    bad_headers_df = with_header_check(uploads_df).where("NOT header_ok")
    warehouse.report(
        WRONG_HEADERS,
        bad_headers_df.select("upload_id", "file_name", "header"),
        ["upload_id"],
    )
    records_df = scan_uploads(uploads_df).where("record_no IS NOT NULL")
    return records_df.select("upload_id", "record_no", "malformed", *PRICE_COLUMNS)


def validate_uploads(scanned_df: DataFrame) -> DataFrame:
    """Return each upload's ``verdict`` (its first failed check, or 'ok') and ``record_count``."""
    header_ok = bool_and("header_ok")
    record_count = count("record_no")
    status = (
        when(~header_ok, "bad_header")
        .when(record_count == 0, "no_records")
        .when(bool_or("malformed"), "malformed")
        .when(~bool_and(is_sound()), "bad_value")
        .when(count_distinct("id") < record_count, "duplicate_id")
        .otherwise("ok")
    )
    return scanned_df.groupBy("upload_id").agg(
        status.alias("verdict"), when(header_ok, record_count).alias("record_count")
    )


def find_duplicate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Find duplicate uploads by content hash, with the earliest matching upload as ``copy_of``."""
    digest = unhex(sha2("content", 256)).alias("digest")
    digests_df = checkpoint_rows(uploads_df.select("upload_id", digest))
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("upload_id").alias("copy_of"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates_df = lookup_join(
        digests_df, originals_df, ["digest"], row_id="upload_id"
    )
    return duplicates_df.where("copy_of < upload_id").select("upload_id", "copy_of")


def load_uploads(warehouse: Warehouse, uploads_df: DataFrame) -> None:
    """Apply valid uploads in arrival order and quarantine invalid uploads in full."""
    scanned_df = checkpoint_rows(scan_uploads(uploads_df))
    errors_df = measured(
        validate_uploads(scanned_df)
        .where("verdict NOT IN ('ok', 'no_records')")
        .select("upload_id", col("verdict").alias("reason"))
    )
    valid_df = scanned_df.where("record_no IS NOT NULL").join(
        errors_df, "upload_id", "left_anti"
    )
    incoming_df = valid_df.select(
        *PRICE_COLUMNS, "file_name", "received_at", "upload_id"
    )
    rejected_df = uploads_df.join(errors_df, "upload_id")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(QUARANTINED_UPLOADS, rejected_df, ["upload_id"]),
        lambda: merge_prices(warehouse, incoming_df, ["received_at", "upload_id"]),
    )


def price_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files into typed rows, flagging malformed records."""
    return read_uploads(Warehouse.fresh(spark), Dataset(spark, data_dir).price_uploads)


def price_upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's pre-load validation result and the upload it duplicates, if any."""
    uploads_df = Dataset(spark, data_dir).price_uploads
    validation_df = validate_uploads(scan_uploads(uploads_df))
    return validation_df.join(find_duplicate_uploads(uploads_df), "upload_id", "left")


def price_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices after applying all valid uploads."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    load_uploads(warehouse, dataset.price_uploads)
    return warehouse.prices.read().select(*PRICE_COLUMNS, "upload_id")
