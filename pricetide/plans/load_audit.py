"""What a price load does row by row: the changes it makes and the updates its mark loses.

The functions take a judged feed and the prices as they stood before the load. A DataFrame read
from the warehouse keeps its rows, so they serve both as a dry run and after the load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from pricetide.functions.utc import MINUTE, micros_between
from pricetide.plans.checkpoint_log import get_stored_watermark
from pricetide.plans.load_rules import (
    APPLIED,
    DEFAULT_RULES,
    SKIPPED,
    EvaluatedFeed,
    LoadRules,
    evaluate_feed,
)
from pricetide.schemas import PRICE_TYPE
from pricetide.sources.change_files import ChangeFeed
from pricetide.sources.changes import (
    FEED_ORDER,
    newest_first,
    parse_valid_changes,
    parse_changes,
    with_raw_fields,
)
from pricetide.sources.dataset import Dataset
from pricetide.sources.tables import KeyedTable
from pricetide.sources.warehouse import Warehouse

FILE_REPORT = "price_load_files"
LATE_ROWS = "late_price_rows"
ALLOWED_LATENESS_MINUTES = (5, 60, 1440, 10080)
_VERSION_COLUMNS = ("price", "currency", "system_timestamp")


def classify_row_changes(
    judged: EvaluatedFeed, stored: DataFrame, version: Sequence[str] = _VERSION_COLUMNS
) -> DataFrame:
    """Each accepted row with its ``change_type``, and as ``old`` these columns of the row it met.

    The type is 'insert', 'update' or 'refused', and ``met_own`` says that the same load wrote the
    old row. A file offers one row per id, so an id's window is no longer than the number of files,
    however often the feed mentions the id.
    """
    versions = stored.select("id", *version, lit(0).alias("file_no")).unionByName(
        judged.offered(), allowMissingColumns=True
    )
    earlier = (
        Window.partitionBy("id")
        .orderBy("file_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    standing = struct(*newest_first("file_no"))
    old = min_by(struct(*version), standing).over(earlier)
    met_own = min_by("file_no", standing).over(earlier) > 0
    change_type = (
        when(isnull("old"), "insert")
        .when(col("system_timestamp") > col("old.system_timestamp"), "update")
        .otherwise("refused")
    )
    met = versions.withColumns({"old": old, "met_own": met_own}).where("file_no > 0")
    return met.withColumn("change_type", change_type)


def build_change_feed(judged: EvaluatedFeed, stored: DataFrame) -> DataFrame:
    """Every insert and update of the load, with the old and new price and currency."""
    changes = classify_row_changes(judged, stored).where("change_type != 'refused'")
    return changes.select(
        "line_id",
        "file_name",
        "id",
        "change_type",
        col("old.price").alias("old_price"),
        col("old.currency").alias("old_currency"),
        col("price").alias("new_price"),
        col("currency").alias("new_currency"),
        "system_timestamp",
    )


def get_change_feed_table(warehouse: Warehouse) -> KeyedTable:
    """The stored rows of ``change_feed``. A version is its own key, so a rerun adds no copies."""
    schema = (
        "line_id bigint, file_name string, id string, change_type string, "
        f"old_price {PRICE_TYPE}, old_currency string, new_price {PRICE_TYPE}, new_currency string, "
        "system_timestamp timestamp"
    )
    return warehouse.table("price_change_feed", schema, ["id", "system_timestamp"])


def record_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Add changes to the stored feed, and read all of it."""
    table = get_change_feed_table(warehouse)
    table.upsert(changes)
    return table.read()


def build_file_report(judged: EvaluatedFeed, stored: DataFrame) -> DataFrame:
    """Each file's status and mark, and for applied and skipped files what became of their rows."""
    effects = {
        "inserted_rows": "insert",
        "updated_rows": "update",
        "refused_rows": "refused",
    }
    tallies = (
        count_if(col("change_type") == kind).alias(n) for n, kind in effects.items()
    )
    counts = classify_row_changes(judged, stored).groupBy("file_name").agg(*tallies)
    files = judged.files().join(counts, "file_name", "left").fillna(0, list(effects))
    dropped = expr("row_count - inserted_rows - updated_rows - refused_rows")
    was_filtered = col("status").isin(APPLIED, SKIPPED)
    return files.withColumn("dropped_rows", dropped).select(
        "file_name",
        "status",
        "row_count",
        "max_system_timestamp",
        *(
            when(was_filtered, col(name)).alias(name)
            for name in ("dropped_rows", *effects)
        ),
        "mark_after",
    )


def dropped_rows(judged: EvaluatedFeed) -> DataFrame:
    """The rows that the mark drops, each with the mark, a reason and its ``raw`` fields."""
    typed = parse_changes(with_raw_fields(judged.feed.records), "id", "updated_at")
    reason = (
        when(isnull("updated_at"), "blank")
        .when(col("updated_at") == col("mark"), "equal")
        .otherwise("earlier")
    )
    late = judged.filtered(typed).where("NOT accepted").withColumn("reason", reason)
    return late.select(
        "line_id", "file_name", "id", "updated_at", "mark", "reason", "raw"
    )


def write_audit_trail(warehouse: Warehouse, judged: EvaluatedFeed) -> None:
    """Store the changes that a load is about to make, and the rows that it is about to drop.

    A file that an earlier load went through, and that has not changed since, drops nothing new.
    """
    record_changes(warehouse, build_change_feed(judged, warehouse.prices.read()))
    dropped = dropped_rows(judged)
    if warehouse.has_report(FILE_REPORT):
        done = warehouse.read_report(FILE_REPORT).where(
            col("status").isin(APPLIED, SKIPPED)
        )
        same = judged.files().join(
            done, ["file_name", "row_count", "max_system_timestamp"], "semi"
        )
        dropped = dropped.join(same, "file_name", "left_anti")
    warehouse.report(LATE_ROWS, dropped, [*FEED_ORDER, "raw"])


def find_lost_updates(judged: EvaluatedFeed, stored: DataFrame) -> DataFrame:
    """Items whose newest sound version was dropped, beside what the load left for them."""
    changes = judged.filtered(parse_valid_changes(judged.feed.records))
    versions = stored.select(
        "id", *_VERSION_COLUMNS, lit(True).alias("accepted")
    ).unionByName(
        changes.select("id", *_VERSION_COLUMNS, "accepted", "file_no", "line_id"),
        allowMissingColumns=True,
    )
    version = struct("line_id", *_VERSION_COLUMNS)
    order = struct(*newest_first("file_no", "line_id"))
    items = versions.groupBy("id").agg(
        min_by(version, order).alias("lost"),
        min_by(version, when(col("accepted"), order)).alias("loaded"),
    )
    return items.where(
        "loaded IS NULL OR loaded.system_timestamp < lost.system_timestamp"
    ).select(
        "id",
        "lost.line_id",
        *(col("lost")[name].alias(f"lost_{name}") for name in _VERSION_COLUMNS),
        *(col("loaded")[name].alias(f"loaded_{name}") for name in _VERSION_COLUMNS),
    )


def build_allowed_lateness_report(
    judged: EvaluatedFeed, allowances: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """How many sound dropped rows and ids each lateness allowance, in minutes, would let in."""
    dropped = judged.filtered(parse_valid_changes(judged.feed.records)).where(
        "NOT accepted"
    )
    lateness = micros_between("updated_at", "mark")
    per_id = dropped.groupBy("id").agg(
        count("*").alias("dropped"),
        *(
            count_if(lateness < minutes * MINUTE).alias(f"in_{minutes}")
            for minutes in allowances
        ),
    )
    lines = (
        struct(
            lit(minutes).alias("allowance_minutes"),
            zeroifnull(F.sum(f"in_{minutes}")).alias("recovered_rows"),
            count_if(col(f"in_{minutes}") > 0).alias("recovered_ids"),
            zeroifnull(F.sum("dropped") - F.sum(f"in_{minutes}")).alias(
                "still_dropped"
            ),
        )
        for minutes in allowances
    )
    return per_id.agg(array(*lines).alias("lines")).select(inline("lines"))


def dry_run(data: Dataset, rules: LoadRules = DEFAULT_RULES) -> EvaluatedFeed:
    """Judge all of a dataset's change files from its stored mark."""
    feed = ChangeFeed.from_records(data.price_changes)
    return evaluate_feed(feed, get_stored_watermark(data.checkpoints), rules)


def price_load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the price load does with each change file, and where the mark stands afterwards."""
    data = Dataset(spark, data_dir)
    return build_file_report(dry_run(data), data.prices)


def price_load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's inserts and updates, written to a table for downstream readers."""
    data = Dataset(spark, data_dir)
    return record_changes(
        Warehouse.fresh(spark), build_change_feed(dry_run(data), data.prices)
    )


def late_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change rows that the mark drops, kept in a table together with their raw fields."""
    late = dropped_rows(dry_run(Dataset(spark, data_dir)))
    return Warehouse.fresh(spark).store(LATE_ROWS, late, ["line_id"]).drop("raw")


def lost_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items that the load leaves missing or out of date because the mark dropped a version."""
    data = Dataset(spark, data_dir)
    return find_lost_updates(dry_run(data), data.prices)


def late_row_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a lateness allowance of five minutes, an hour, a day or a week would recover."""
    return build_allowed_lateness_report(dry_run(Dataset(spark, data_dir)))
