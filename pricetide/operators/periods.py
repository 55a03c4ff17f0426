"""Validity periods from successive observations (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from pricetide.operators.timeline import Timeline


def collapse_into_periods(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    count_rows: bool = False,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` (null-safe) into one period.

    ``period_no`` is 1-based. ``valid_from`` is the first ``order`` column at the start of the
    period, and ``valid_to`` is the next period's ``valid_from``, or null for the last. With
    ``count_rows``, ``row_count`` is the number of rows in the period.
    """
    state = struct(*value_cols)
    time = col(order[0])
    timeline = Timeline.of(df.select(*key, *order, *value_cols), key, order)
    if count_rows:
        timeline = timeline.with_running("_place", lit(1)).with_total("_rows", lit(1))
    period_starts = (
        timeline.with_previous("_before", state)
        .where(~state.eqNullSafe(col("_before")))
        .with_running("period_no", lit(1))
        .with_next("valid_to", time)
    )
    columns = [
        *key,
        col("period_no").cast("int"),
        *value_cols,
        time.alias("valid_from"),
        "valid_to",
    ]
    if not count_rows:
        return period_starts.rows.select(*columns)
    row_count = coalesce("_next_place", col("_rows") + 1) - col("_place")
    periods = period_starts.with_next("_next_place", col("_place"))
    return periods.rows.select(*columns, row_count.alias("row_count"))
