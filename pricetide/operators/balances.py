"""Daily running balances from dated movements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    sequence,
)


def compute_daily_balances(
    calendar: DataFrame,
    movements: DataFrame,
    key: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Return the running totals of each key's movements for every ``day`` in the calendar.

    ``movements`` has one row per key and ``day``, so window size is bounded by the number of
    days. A key has no output rows before its first movement.
    """
    window = Window.partitionBy(*key).orderBy("day")
    intervals = movements.select(
        *key,
        *(F.sum(name).over(window).alias(name) for name in amount_cols),
        col("day").alias("since"),
        date_sub(lead("day").over(window), 1).alias("until"),
    )
    clipped = intervals.withColumns(
        {
            "since": greatest("since", calendar.agg(F.min("day")).scalar()),
            "until": least("until", calendar.agg(F.max("day")).scalar()),
        }
    )
    days = explode(sequence("since", "until")).alias("day")
    daily_balances = clipped.where("since <= until").select(*key, *amount_cols, days)
    return daily_balances.join(calendar, "day", "left_semi")
