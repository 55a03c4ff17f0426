"""As-of join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from pricetide.operators.skew import salt_count, get_shuffle_partitions
from pricetide.sources.scratch import measured

_SORT_COLUMNS = "_time", "_side", "_tie_break"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    left_outline: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its time.

    Each order names a time column and a unique id that breaks ties. Both sides are bucketed by key
    and time slice, and each bucket also gets the right row that was current at its start. That row
    depends only on the right side, so the left side is shuffled once and never materialized.
    Buckets that are still skewed are salted. No candidate pairs are generated.

    Skewed buckets are detected by sampling the left side, or ``left_outline`` if given: a cheaper
    DataFrame with approximately the same keys and times.
    """

    def prepare_side(
        df: DataFrame, order: tuple[str, str], side: int, payload_col: str
    ) -> DataFrame:
        time_col, tie_break_col = order
        return df.select(
            *key,
            col(time_col).alias("_time"),
            lit(side).alias("_side"),
            col(tie_break_col).alias("_tie_break"),
            struct(*(name for name in df.columns if name not in key)).alias(
                payload_col
            ),
        )

    right_events = measured(prepare_side(right, right_order, 0, "_right"))
    n_slices, time_slice = _build_time_slices(right_events, key)
    right_events = right_events.withColumn("_slice", time_slice)
    right_events = right_events.unionByName(
        _forward_fill_slices(right_events, key, n_slices)
    )
    left_events = prepare_side(left, left_order, 1, "_left").withColumn(
        "_slice", time_slice
    )

    sample_source = left if left_outline is None else left_outline
    sample_source = sample_source.withColumnRenamed(left_order[0], "_time")
    n_salts = salt_count(
        sample_source.select(*key, time_slice.alias("_slice")), [*key, "_slice"]
    )
    combined = right_events.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).unionByName(
        left_events.withColumn("_salt", pmod(xxhash64("_tie_break"), n_salts)),
        allowMissingColumns=True,
    )
    bucket_window = Window.partitionBy(*key, "_slice", "_salt").orderBy(*_SORT_COLUMNS)
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    matched = combined.withColumn(
        "_match", last("_right", ignorenulls=True).over(running_window)
    )
    return matched.where("_side = 1").select(*key, "_left.*", "_match.*")


def _build_time_slices(
    right_events: DataFrame, key: Sequence[str]
) -> tuple[int, Column]:
    """Split the right side's time range into equal slices; return their count and the slice index.

    Uses enough slices to occupy all tasks, capped at the average number of rows per key.
    """
    time = col("_time").cast("timestamp").cast("double")
    min_time, max_time, n_rows, n_keys = right_events.agg(
        zeroifnull(F.min(time)),
        zeroifnull(F.max(time)),
        count("*"),
        approx_count_distinct(xxhash64(*key)),
    ).first()
    n_slices = max(
        1, min(4 * get_shuffle_partitions(right_events), n_rows // max(n_keys, 1))
    )
    slice_index = floor((time - min_time) / max(max_time - min_time, 1) * n_slices)
    return n_slices, least(greatest(slice_index, lit(0)), lit(n_slices - 1))


def _forward_fill_slices(
    right_events: DataFrame, key: Sequence[str], n_slices: int
) -> DataFrame:
    """Forward-fill each slice's last row per key, up to and including the next non-empty slice."""
    last_per_slice = right_events.groupBy(*key, "_slice").agg(
        max_by(struct(*_SORT_COLUMNS, "_right"), struct(*_SORT_COLUMNS)).alias("last")
    )
    end_slice = lead("_slice", 1, n_slices - 1).over(
        Window.partitionBy(*key).orderBy("_slice")
    )
    return (
        last_per_slice.withColumn("until", end_slice)
        .where("until > _slice")
        .select(
            *key,
            "last.*",
            explode(sequence(col("_slice") + 1, "until")).alias("_slice"),
        )
    )
