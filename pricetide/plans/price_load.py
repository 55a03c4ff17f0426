"""Incrementally load change files into the price table and update the checkpoint log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from pricetide.operators.keyed import (
    first_per_key,
    narrowed_to,
    filter_new_or_updated_rows,
)
from pricetide.plans.checkpoint_log import PRICE_LOAD_NAME, CheckpointLog
from pricetide.plans.load_audit import FILE_REPORT, write_audit_trail
from pricetide.plans.load_rules import (
    APPLIED,
    DEFAULT_RULES,
    FAILED,
    WatermarkPolicy,
    FeedReader,
    EvaluatedFeed,
    LoadRules,
    BadDataPolicy,
    evaluate_feed,
)
from pricetide.plans.rollback import write_undo_journal, roll_back
from pricetide.schemas import PRICE_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources import filesystem
from pricetide.sources.change_files import ChangeFeed, ChangeFolder
from pricetide.sources.changes import (
    FEED_ORDER,
    newest_first,
    parse_changes,
    get_invalid_rows,
    with_raw_fields,
)
from pricetide.sources.dataset import Dataset
from pricetide.sources.warehouse import Warehouse

QUARANTINED_FILES = "quarantined_price_files"
QUARANTINED_ROWS = "quarantined_price_rows"


def merge_prices(
    warehouse: Warehouse, incoming_df: DataFrame, tiebreakers: Sequence[str]
) -> None:
    """Upsert the latest row per id if the id is new or the row is strictly newer."""
    warehouse.prices.upsert(
        select_upsert_rows(incoming_df, warehouse.prices.read(), tiebreakers)
    )


def select_upsert_rows(
    incoming_df: DataFrame, existing_df: DataFrame, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row for each new or updated id, resolving ties by ``tiebreakers``."""
    latest_df = first_per_key(incoming_df, ["id"], newest_first(*tiebreakers))
    return filter_new_or_updated_rows(
        latest_df, existing_df, ["id"], ["system_timestamp"]
    )


def load_prices(
    warehouse: Warehouse,
    feed: ChangeFeed | FeedReader,
    rules: LoadRules = DEFAULT_RULES,
    load_name: str = PRICE_LOAD_NAME,
) -> EvaluatedFeed:
    """Apply a change feed from the stored watermark and return each file's outcome.

    Validation runs first, then a single price write, then the checkpoint write, so the watermark
    is never ahead of the stored prices. If a run crashes between the two writes, the retry is
    idempotent: it accepts the same rows, but their timestamps are no newer than the stored ones.
    """
    warehouse.prices.create_if_absent()
    log = CheckpointLog(warehouse.checkpoints, load_name)
    head = log.open()
    evaluated_feed = evaluate_feed(feed, head.mark, rules)
    applied_files = evaluated_feed.having(APPLIED)
    load_no = lit(warehouse.next_report_number(FILE_REPORT))

    def write_prices() -> None:
        if applied_files:
            accepted_df = evaluated_feed.accepted().select(
                *PRICE_COLUMNS, *FEED_ORDER, "file_no"
            )
            max_rows = sum(file.row_count for file in applied_files)
            key_filter = partial(
                narrowed_to, incoming=accepted_df, key=["id"], incoming_rows=max_rows
            )
            existing_df = warehouse.prices.read(key_filter)
            changed_df = select_upsert_rows(
                accepted_df, existing_df, ["file_no", "line_id"]
            )
            warehouse.prices.upsert(changed_df.withColumn("load_no", load_no))

    if rules.audit:
        write_audit_trail(warehouse, evaluated_feed)
    if rules.undoable and applied_files:
        write_undo_journal(warehouse, evaluated_feed, load_no)
    run_concurrently(
        warehouse.spark,
        write_prices,
        lambda: _quarantine_bad_data(warehouse, evaluated_feed),
    )
    if applied_files:
        log.append(head, [(file.file_name, file.mark_after) for file in applied_files])
    warehouse.report(
        FILE_REPORT, evaluated_feed.files().withColumn("load_no", load_no).coalesce(1)
    )
    return evaluated_feed


def load_folder(
    warehouse: Warehouse,
    folder: str,
    file_names: Sequence[str] = (),
    rules: LoadRules = DEFAULT_RULES,
    parts: bool = False,
) -> EvaluatedFeed:
    """Load the given CSV change files in order, or by default all files in the folder by name."""
    filesystem.require_exists(warehouse.spark, folder)
    read_feed = partial(ChangeFolder(warehouse.spark, folder, parts).feed, file_names)
    return load_prices(warehouse, read_feed, rules)


def _quarantine_bad_data(warehouse: Warehouse, evaluated_feed: EvaluatedFeed) -> None:
    """Quarantine each rejected record once, with its raw fields and the rejection reason."""
    records_df = evaluated_feed.feed.records
    dedup_key = [*FEED_ORDER, *PRICE_COLUMNS]
    if (
        evaluated_feed.rules.on_bad_data != BadDataPolicy.STOP
        and evaluated_feed.having(FAILED)
    ):
        reasons_df = evaluated_feed.files(FAILED).select("file_name", "reason")
        warehouse.report(
            QUARANTINED_FILES, records_df.join(reasons_df, "file_name"), dedup_key
        )
    if evaluated_feed.rules.on_bad_data == BadDataPolicy.QUARANTINE_ROWS:
        invalid_df = get_invalid_rows(parse_changes(with_raw_fields(records_df)))
        warehouse.report(QUARANTINED_ROWS, invalid_df, dedup_key)


def load_dataset(
    spark: SparkSession, data_dir: str, rules: LoadRules = DEFAULT_RULES
) -> Warehouse:
    """Create a warehouse from a dataset's stored state and load all of its price changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    load_prices(warehouse, ChangeFeed.from_records(dataset.price_changes), rules)
    return warehouse


def first_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into an empty warehouse and return the checkpoint log with a running item count."""
    warehouse = Warehouse.fresh(spark)
    evaluated_feed = load_prices(
        warehouse, ChangeFeed.from_records(Dataset(spark, data_dir).price_changes)
    )
    first_seen_df = (
        evaluated_feed.accepted().groupBy("id").agg(F.min("file_no").alias("file_no"))
    )
    insert_counts_df = (
        first_seen_df.groupBy("file_no")
        .count()
        .join(evaluated_feed.files(APPLIED), "file_no")
    )
    log_df = warehouse.checkpoints.read().join(insert_counts_df, "file_name", "left")
    # The log has one entry per applied file.
    running_total = F.sum("count").over(
        Window.partitionBy("pipeline_name").orderBy("id")
    )
    item_count = coalesce(running_total, lit(0)).alias("item_count")
    return log_df.select(
        "id", "pipeline_name", "last_system_timestamp", "file_name", item_count
    )


def price_load_resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices after a load that quarantines failed files and continues."""
    warehouse = load_dataset(spark, data_dir, LoadRules(BadDataPolicy.SET_ASIDE_FILE))
    return warehouse.prices.read().select(*PRICE_COLUMNS, "file_name")


def price_load_accepted_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices after a load in which only accepted rows advance the watermark."""
    warehouse = load_dataset(
        spark, data_dir, LoadRules(advance_on=WatermarkPolicy.ACCEPTED_ROWS)
    )
    return warehouse.prices.read().select(*PRICE_COLUMNS, "file_name")


def price_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices after a load that quarantines invalid rows instead of failing the file."""
    warehouse = load_dataset(spark, data_dir, LoadRules(BadDataPolicy.QUARANTINE_ROWS))
    return warehouse.prices.read().select(*PRICE_COLUMNS, "line_id")


def price_load_rollback(
    spark: SparkSession, data_dir: str, first_file: str = "prices_2024-11-15.csv"
) -> DataFrame:
    """Load all files, roll back from ``first_file`` onward, and return the outcome per id."""
    return roll_back(
        load_dataset(spark, data_dir, LoadRules(undoable=True)), first_file
    )
