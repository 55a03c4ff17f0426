"""Roll back a price load from a given file onward, since a replay cannot revert newer versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
)

from pricetide.plans.checkpoint_log import PRICE_LOAD_NAME, WRITE_ORDER, CheckpointLog
from pricetide.plans.load_audit import classify_row_changes
from pricetide.plans.load_rules import EvaluatedFeed
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.scratch import measured
from pricetide.sources.tables import KeyedTable
from pricetide.sources.warehouse import Warehouse


class RollbackError(Exception):
    """Raised, before any changes are made, when the files cannot be rolled back."""


def undo_journal(warehouse: Warehouse) -> KeyedTable:
    """Return the journal of written row versions, each with its full ``old`` pre-image, if any."""
    old_fields = ", ".join(
        field.simpleString() for field in warehouse.prices.schema[1:]
    )
    schema = f"id string, system_timestamp timestamp, file_name string, old struct<{old_fields}>"
    key = ["id", "system_timestamp"]
    return warehouse.table("price_undo_journal", f"{schema}, undone boolean", key)


def write_undo_journal(
    warehouse: Warehouse, evaluated_feed: EvaluatedFeed, load_no: Column
) -> None:
    """Record a load's pending writes in the undo journal."""
    changes_df = classify_row_changes(
        evaluated_feed, warehouse.prices.read(), warehouse.prices.schema.names[1:]
    )
    # A row from an earlier file in the same load does not have a load_no yet.
    old_load_no = when(col("met_own"), load_no).otherwise(col("old.load_no"))
    pre_image = col("old").withField("load_no", old_load_no)
    writes_df = changes_df.where("change_type != 'refused'")
    undo_journal(warehouse).upsert(
        writes_df.withColumns({"old": pre_image, "undone": lit(False)})
    )


def roll_back(
    warehouse: Warehouse, first_file: str, load_name: str = PRICE_LOAD_NAME
) -> DataFrame:
    """Roll back every applied file whose name sorts at or after ``first_file``.

    The files must have been loaded as ``undoable``. Returns one row per id that they wrote: the
    restored row, the ``action`` ('restore' or 'delete'), the number of ``undone_writes``, and the
    restored watermark (``mark``). The watermark is reset first, so it is never ahead of the prices;
    after a crash, rerun the rollback. Rows since overwritten by an upload or backfill are skipped.
    """
    log = CheckpointLog(warehouse.checkpoints, load_name)
    journal = undo_journal(warehouse)
    head = log.open()
    watermark = _get_watermark_before(log, first_file)
    in_rollback_range = col("file_name") >= first_file
    should_revert = (in_rollback_range & isnotnull("load_no")).eqNullSafe(True)
    prices_df = warehouse.prices.read()
    writes_df = journal.read().where(in_rollback_range & ~col("undone"))
    # Timestamps strictly increase per id, so the earliest write's pre-image is the row to restore.
    pre_images_df = writes_df.groupBy("id").agg(
        min_by("old", "system_timestamp").alias("old"),
        count("*").alias("undone_writes"),
    )
    reverted_df = measured(
        prices_df.where(should_revert).select("id").join(pre_images_df, "id", "left")
    )
    previous_df = reverted_df.select("undone_writes", "old.*")
    if not previous_df.where(isnull("undone_writes") | should_revert).isEmpty():
        raise RollbackError(f"a file from {first_file} on was not loaded as undoable")

    has_writes = not writes_df.isEmpty()
    if has_writes or watermark != head.mark:
        log.append(head, [(None, watermark)])
    if has_writes:
        restored_df = reverted_df.where("old IS NOT NULL").select("id", "old.*")
        warehouse.prices.replace(
            prices_df.where(~should_revert).unionByName(restored_df)
        )
        journal.upsert(writes_df.withColumn("undone", lit(True)))
    return reverted_df.select(
        "id",
        *(f"old.{name}" for name in PRICE_COLUMNS[1:]),
        when(isnull("old"), "delete").otherwise("restore").alias("action"),
        "undone_writes",
        timestamp_micros(lit(watermark)).alias("mark"),
    )


def _get_watermark_before(log: CheckpointLog, first_file: str) -> int:
    """Replay the log (one entry per applied file) to find the watermark before ``first_file``."""
    entries_df = log.entries().orderBy(*WRITE_ORDER)
    active_entries: list[tuple[str | None, int]] = []
    for name, watermark in entries_df.select(
        "file_name", unix_micros("last_system_timestamp")
    ).collect():
        # An entry with no file name resets the watermark, cancelling files that advanced past it.
        while name is None and active_entries and active_entries[-1][1] > watermark:
            active_entries.pop()
        active_entries.append((name, watermark))

    rollback_indices = [
        i
        for i, (name, _) in enumerate(active_entries)
        if name is not None and name >= first_file
    ]
    if not rollback_indices:
        return active_entries[-1][1]
    if any(
        name is not None and name < first_file
        for name, _ in active_entries[rollback_indices[0] :]
    ):
        raise RollbackError(
            f"a file before {first_file} was applied after one of those to undo"
        )
    return active_entries[rollback_indices[0] - 1][1]
