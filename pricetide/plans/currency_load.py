"""Refresh the currency table from landed currency lists.

Each response is one *run*. A run's status is 'empty' if it has no valid entries, 'failed' if any
valid entry has an empty code or name, and 'applied' otherwise. Runs are ordered by ``fetched_at``
and ``run_id``, but none depends on another's outcome, so they are all applied in a single batch.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from pricetide.functions.fields import blank_to_null
from pricetide.schemas import CURRENCIES, CURRENCY_COLUMNS
from pricetide.session import run_concurrently
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import (
    parse_currency_entries,
    filter_rejected,
    filter_valid,
)
from pricetide.sources.scratch import checkpoint_rows, measured
from pricetide.sources.warehouse import Warehouse

CURRENCY_SNAPSHOT = "currencies"
CURRENCY_RUNS = "currency_runs"
REJECTED_CURRENCIES = "rejected_currencies"
RUN_ORDER = ("fetched_at", "run_id")


@dataclass(frozen=True)
class CurrencyLists:
    """Currency responses, parsed and validated once.

    entries: all entries from all lists, each with its ``reject_reason``.
    runs:    ``run_id``, ``fetched_at``, ``valid_currencies`` and ``currency_status``.
    """

    entries: DataFrame
    runs: DataFrame

    @classmethod
    def parse(cls, responses: DataFrame) -> "CurrencyLists":
        entries = checkpoint_rows(parse_currency_entries(responses))
        # JSON keys are unique after parsing, so only an empty code can violate the primary key.
        checks = filter_valid(entries).select(
            *RUN_ORDER, expr("code = '' OR name = '' AS broken")
        )
        status = when(count("broken") == 0, "empty").when(bool_or("broken"), "failed")
        runs = (
            checks.unionByName(responses.select(*RUN_ORDER), allowMissingColumns=True)
            .groupBy(*RUN_ORDER)
            .agg(
                count("broken").alias("valid_currencies"),
                status.otherwise("applied").alias("currency_status"),
            )
        )
        return cls(entries, measured(runs))

    def staged(self) -> DataFrame:
        """Return the valid entries from all runs, with blank symbols converted to null."""
        return filter_valid(self.entries).withColumn(
            "symbol", blank_to_null(col("symbol"))
        )

    def committed(self) -> DataFrame:
        """Return the staged entries from applied runs."""
        failed_runs = self.runs.where("currency_status = 'failed'").select("run_id")
        return self.staged().join(failed_runs, "run_id", "left_anti")

    @cached_property
    def last_run(self) -> tuple[int, ...]:
        return _get_latest_run_key(self.runs)

    def snapshot_last_run(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        staged: DataFrame,
        report_name: str,
    ) -> None:
        """Overwrite a snapshot with the latest run's rows, unless the report has a later run.

        Raises if the snapshot cannot be read back, so call this before committing.
        """
        report_exists = warehouse.has_report(report_name)
        if report_exists and self.last_run < _get_latest_run_key(
            warehouse.read_report(report_name)
        ):
            return
        latest_rows = staged.where(col("run_id").isin(*self.last_run[1:]))
        warehouse.snapshot(name, schema).overwrite_checked(
            latest_rows.to(StructType.fromDDL(schema))
        )


def _get_latest_run_key(runs: DataFrame) -> tuple[int, ...]:
    """Return the latest run's fetch time (epoch microseconds) and id, or ``()`` if none exists."""
    sorted_runs = runs.orderBy(*map(desc, RUN_ORDER))
    return tuple(sorted_runs.select(unix_micros("fetched_at"), "run_id").first() or ())


def build_currency_upserts(
    entries: DataFrame, stored_currencies: DataFrame
) -> DataFrame:
    """Build the rows to upsert: each code's latest name and symbol, and its first and last run.

    Late-arriving runs are ordered by fetch time, so they never overwrite newer values.
    """
    run_key = struct(*RUN_ORDER)
    incoming = entries.groupBy("code").agg(
        max_by(struct("name", "symbol", run_key.alias("named_in")), run_key).alias(
            "last"
        ),
        F.min(run_key).alias("first_run"),
    )
    old_values = struct("name", "symbol", "named_in").alias("old")
    existing = stored_currencies.select("code", "listed_since", old_values)
    is_stale = col("old.named_in") > col("last.named_in")
    latest = when(is_stale, col("old")).otherwise(col("last"))
    is_created_by_run = isnull("old") | isnotnull("listed_since")
    listed_since = when(is_created_by_run, least("listed_since", "first_run"))
    merged = incoming.join(existing, "code", "left").withColumns(
        {"last": latest, "listed_since": listed_since}
    )
    return merged.select("code", "last.*", "listed_since")


def refresh_currencies(warehouse: Warehouse, currency_lists: CurrencyLists) -> None:
    """Snapshot the latest run, upsert applied runs, and report each reject and run outcome once."""
    table = warehouse.currencies
    run_concurrently(
        warehouse.spark,
        lambda: currency_lists.snapshot_last_run(
            warehouse,
            CURRENCY_SNAPSHOT,
            CURRENCIES,
            currency_lists.staged(),
            CURRENCY_RUNS,
        ),
        lambda: warehouse.report(
            REJECTED_CURRENCIES,
            filter_rejected(currency_lists.entries),
            ["run_id", "code"],
        ),
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(
            build_currency_upserts(currency_lists.committed(), table.read())
        ),
        lambda: warehouse.report(CURRENCY_RUNS, currency_lists.runs, ["run_id"]),
    )


def currency_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency table after applying all landed currency lists."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.fresh_warehouse()
    refresh_currencies(warehouse, CurrencyLists.parse(dataset.currency_responses))
    return warehouse.currencies.read().select(*CURRENCY_COLUMNS)
