"""Individual steps of the price load and the view, exposed separately for debugging."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, zeroifnull

from pricetide.operators.constraints import count_nulls, find_duplicate_keys
from pricetide.operators.conversion import with_converted_price, with_rate
from pricetide.operators.keyed import last_per_key
from pricetide.plans.checkpoint_log import WRITE_ORDER, CheckpointLog
from pricetide.plans.load_audit import dry_run
from pricetide.plans.load_rules import APPLIED, SKIPPED, LoadRules, BadDataPolicy
from pricetide.plans.price_load import load_dataset, load_prices, select_upsert_rows
from pricetide.plans.views import publish_view
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.change_files import ChangeFeed
from pricetide.sources.changes import FEED_ORDER, parse_changes, with_raw_fields
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse

_VALIDATE_ALL_FILES_RULES = LoadRules(BadDataPolicy.SET_ASIDE_FILE)


def _select_raw_and_typed_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    parsed = parse_changes(
        with_raw_fields(Dataset(spark, data_dir).price_changes), *fields
    )
    return parsed.select(
        "line_id", *(col("raw")[f].alias(f"{f}_text") for f in fields), *fields
    )


def uuid_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's raw id and its canonical UUID."""
    return _select_raw_and_typed_fields(spark, data_dir, "id")


def price_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's raw price and its value rounded to cents."""
    return _select_raw_and_typed_fields(spark, data_dir, "price")


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of each change's three timestamps."""
    return _select_raw_and_typed_fields(
        spark, data_dir, "created_at", "updated_at", "system_timestamp"
    )


def batch_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's maximum ``system_timestamp``, including dropped rows."""
    versions = parse_changes(Dataset(spark, data_dir).price_changes, "system_timestamp")
    max_timestamp = F.max("system_timestamp").alias("max_system_timestamp")
    return versions.groupBy("file_name").agg(max_timestamp)


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark before and after each file."""
    return (
        dry_run(Dataset(spark, data_dir))
        .files()
        .select("file_name", "mark", "mark_after")
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows, each with the watermark it was compared against."""
    return (
        dry_run(Dataset(spark, data_dir))
        .accepted()
        .select(*FEED_ORDER, "updated_at", "mark")
    )


def empty_batch_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows per file before the first failure. Files with none are skipped."""
    evaluated = dry_run(Dataset(spark, data_dir))
    counts = evaluated.accepted().groupBy("file_name").count()
    files = evaluated.files(APPLIED, SKIPPED).join(counts, "file_name", "left")
    return files.select(
        "file_name", "status", zeroifnull("count").alias("accepted_rows")
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per file in rows after the watermark. Any null fails the file."""
    new_rows = dry_run(Dataset(spark, data_dir), _VALIDATE_ALL_FILES_RULES).after_mark()
    return count_nulls(new_rows, PRICE_COLUMNS, per=["file_name"])


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids per file in rows after the watermark. Any duplicate fails the file."""
    new_rows = dry_run(Dataset(spark, data_dir), _VALIDATE_ALL_FILES_RULES).after_mark()
    return find_duplicate_keys(new_rows.where("id IS NOT NULL"), ["file_name", "id"])


def stop_on_bad_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status, with the failure reason for the file that stops the load."""
    return (
        dry_run(Dataset(spark, data_dir))
        .files()
        .select("file_name", "status", "reason")
    )


def staging_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a staging table, keyed by file and id, with the applied files' accepted rows."""
    accepted = (
        dry_run(Dataset(spark, data_dir)).offered().select("file_name", *PRICE_COLUMNS)
    )
    return Warehouse.fresh(spark).store(
        "accepted_price_rows", accepted, ["file_name", "id"]
    )


def upsert_prices_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to upsert: new ids, and versions strictly newer than the stored ones."""
    dataset = Dataset(spark, data_dir)
    accepted = dry_run(dataset).accepted().select(*PRICE_COLUMNS, "file_no")
    return select_upsert_rows(accepted, dataset.prices, ["file_no"]).drop("file_no")


def table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from only the price table, create the two missing tables, and return row counts."""
    warehouse = Warehouse.fresh(spark)
    warehouse.prices.adopt(Dataset(spark, data_dir).path("item_prices"))
    table_counts = []
    for table in (warehouse.currencies, warehouse.rates, warehouse.prices):
        table.create_if_absent()
        name = lit(table.path.rpartition("/")[2]).alias("table_name")
        is_stored = lit(table.exists()).alias("is_stored")
        table_counts.append(
            table.read().agg(name, is_stored, count("*").alias("row_count"))
        )
    return reduce(DataFrame.union, table_counts)


def checkpoint_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty checkpoint log and return its first entry with the pending row count."""
    log = CheckpointLog(Warehouse.fresh(spark).checkpoints)
    changes = parse_changes(Dataset(spark, data_dir).price_changes, "updated_at")
    pending_count = changes.agg(
        count_if(unix_micros("updated_at") > log.open().mark)
    ).scalar()
    return (
        log.entries()
        .drop("updated_at", "file_name")
        .withColumn("pending_rows", pending_count)
    )


def checkpoint_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return the checkpoint log, with one new entry per applied file."""
    return load_dataset(spark, data_dir).checkpoints.read().drop("updated_at")


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return the checkpoint that the next price load would resume from."""
    entries = CheckpointLog(load_dataset(spark, data_dir).checkpoints).entries()
    return last_per_key(entries, ["pipeline_name"], WRITE_ORDER).drop("updated_at")


def rate_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored item to its NOK exchange rate, if one exists."""
    dataset = Dataset(spark, data_dir)
    return with_rate(dataset.prices.select("id", "currency"), dataset.rates)


def money_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored price with its value converted to NOK."""
    dataset = Dataset(spark, data_dir)
    return with_converted_price(
        dataset.prices.select("id", "price", "currency"), dataset.rates
    )


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort stored prices by id, as the views do. Canonical UUIDs sort like their 16-byte values."""
    return Dataset(spark, data_dir).prices.orderBy("id")


def view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the NOK view, run the price load, then read the view without republishing it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    view_name = publish_view(warehouse)
    load_prices(warehouse, ChangeFeed.from_records(dataset.price_changes))
    return spark.table(view_name)
