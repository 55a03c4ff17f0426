"""Restore the currency and rate tables using only CSV snapshots.

A source is a CSV file or a folder of CSV files. It contains either a single snapshot with just the
table's columns, or snapshots from multiple runs with leading ``fetched_at`` and ``run_id`` columns.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    when,
)

from pricetide.functions.fields import parse_decimal, instant
from pricetide.operators.keyed import last_per_key, anti_join_keys
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.plans.currency_load import RUN_ORDER, build_currency_upserts
from pricetide.plans.rate_load import with_listing_check
from pricetide.schemas import CURRENCY_COLUMNS, PAIR_COLUMNS, RATE_TYPE, RATE_COLUMNS
from pricetide.sources.csv_files import BAD_HEADER, CsvFiles, read_lines
from pricetide.sources.scratch import measured, create_small_dataframe
from pricetide.sources.warehouse import Warehouse

REJECTED_SNAPSHOTS = "refused_snapshots"
_REJECTED_SCHEMA = "run_id bigint, reason string"


def restore_snapshots(
    warehouse: Warehouse, currency_source: str, rate_source: str, by_run: bool = False
) -> DataFrame:
    """Upsert snapshots in run order, currencies first, accepting or rejecting each in full.

    A snapshot is rejected if it has an invalid value, an empty field other than the symbol, a
    duplicate key, or a rate with a code missing from the currency table as of that run. If a source
    cannot be parsed into records, all of its runs are rejected. Returns and reports each rejection
    as ``source``, ``run_id`` (null for an entire source) and ``reason``.
    """
    currencies_table = warehouse.currencies
    rates_table = warehouse.rates
    snapshot_df, source_error = _read_snapshot(
        warehouse.spark, currency_source, CURRENCY_COLUMNS, {}, by_run
    )
    rejected_currency_runs_df = _find_rejected_runs(
        snapshot_df, ["code"], ["code", "name"], lit(False)
    )
    # Null out named_in so the restore also overwrites rows last updated by a later run.
    existing_df = currencies_table.read().withColumn(
        "named_in", when(lit(False), col("named_in"))
    )
    currencies_table.upsert(
        build_currency_upserts(
            anti_join_keys(snapshot_df, rejected_currency_runs_df, "run_id"),
            existing_df,
        )
    )
    rejections_df = _build_rejection_report(
        rejected_currency_runs_df, source_error, currency_source, by_run
    )

    numeric_exprs = {"exchange_rate": parse_decimal(col("exchange_rate"), RATE_TYPE)}
    snapshot_df, source_error = _read_snapshot(
        warehouse.spark, rate_source, RATE_COLUMNS, numeric_exprs, by_run
    )
    flagged_df = with_listing_check(snapshot_df, currencies_table.read())
    rejected_rate_runs_df = _find_rejected_runs(
        flagged_df, PAIR_COLUMNS, RATE_COLUMNS, col("is_orphan")
    )
    rates_table.upsert(
        last_per_key(
            anti_join_keys(snapshot_df, rejected_rate_runs_df, "run_id"),
            PAIR_COLUMNS,
            RUN_ORDER,
        )
    )
    rejections_df = rejections_df.union(
        _build_rejection_report(
            rejected_rate_runs_df, source_error, rate_source, by_run
        )
    )

    warehouse.report(REJECTED_SNAPSHOTS, rejections_df, rejections_df.columns)
    return rejections_df


def _read_snapshot(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    numeric_exprs: Mapping[str, Column],
    by_run: bool,
) -> tuple[DataFrame, str | None]:
    """Return typed rows with run columns and an ``unreadable`` flag, plus any source-level error.

    The DataFrame is empty if there is an error. ``numeric_exprs`` maps each column that must hold
    a positive number to its parsing expression.
    """
    header = [*RUN_ORDER, *columns] if by_run else columns
    if by_run:
        run_id = col("run_id").try_cast("bigint")
        run_columns = {"fetched_at": instant(col("fetched_at")), "run_id": run_id}
        run_error = when(isnull("fetched_at") | isnull("run_id"), "unreadable_run")
    else:
        run_columns = {
            "fetched_at": lit(None).cast("timestamp"),
            "run_id": lit(0).cast("bigint"),
        }
        run_error = lit(None)
    temp_columns = {f"_{name}": expr for name, expr in numeric_exprs.items()}
    typed_columns = {
        name: when(col(f"_{name}") > 0, col(f"_{name}")) for name in numeric_exprs
    }
    invalid_conditions = (
        isnotnull(name) & value.isNull() for name, value in typed_columns.items()
    )
    has_invalid_value = reduce(or_, invalid_conditions, lit(False))
    flags = {"defect": coalesce("defect", run_error), "unreadable": has_invalid_value}

    def parse_records(records_df: DataFrame) -> DataFrame:
        parsed_df = with_columns_no_pushdown(
            records_df.drop("file_name", "record_no"), run_columns | temp_columns
        )
        return parsed_df.withColumns(typed_columns | flags).drop(*temp_columns)

    lines_df = read_lines(spark, [source])
    files = CsvFiles.parse(
        lines_df, header, lambda uri: "snapshot", store_as=parse_records
    )
    source_error = files.found.get("snapshot", BAD_HEADER) or _find_first_error(
        files.stored
    )
    return files.stored.limit(0) if source_error else files.stored, source_error


def _find_first_error(df: DataFrame) -> str | None:
    """Return the alphabetically first error, if any. Parquet filter pushdown skips valid rows."""
    first_row = (
        df.where("defect IS NOT NULL").select("defect").orderBy("defect").first()
    )
    return first_row.defect if first_row else None


def _find_rejected_runs(
    df: DataFrame,
    key: Sequence[str],
    required_columns: Sequence[str],
    is_orphan: Column,
) -> DataFrame:
    """Return each rejected run with its most severe reason, which also sorts first alphabetically.

    Duplicates are detected per currency list, or per run and base currency for rates. Each group's
    aggregation state holds only its distinct codes, regardless of its row count.
    """
    row_error = (
        when(col("unreadable"), "bad_value")
        .when(reduce(or_, map(isnull, required_columns)), "null_value")
        .when(is_orphan, "unknown_code")
    )
    *group_columns, code_column = key
    duplicate_error = when(
        count(code_column) > size(collect_set(code_column)), "repeated_key"
    )
    errors_df = (
        df.select("run_id", *key, row_error.alias("fault"))
        .groupBy("run_id", *group_columns)
        .agg(least(F.min("fault"), duplicate_error).alias("reason"))
        .where("reason IS NOT NULL")
    )
    return measured(errors_df.groupBy("run_id").agg(F.min("reason").alias("reason")))


def _build_rejection_report(
    rejected_df: DataFrame, source_error: str | None, source: str, by_run: bool
) -> DataFrame:
    if source_error:
        rejected_df = create_small_dataframe(
            rejected_df.sparkSession, _REJECTED_SCHEMA, [{"reason": source_error}]
        )
    run_id = when(lit(by_run), col("run_id")).alias("run_id")
    return rejected_df.select(lit(source).alias("source"), run_id, "reason")
