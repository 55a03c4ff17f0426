"""Medians and quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from pricetide.operators.timeline import Timeline

# A KLL sketch of this size has a rank error of about 0.07%.
_SKETCH_SIZE = 4096


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``median`` as a double, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    counts the occurrences of each value and finds the middle from the cumulative count instead.
    """
    counts = (
        df.where(isnotnull(value_col))
        .groupBy(*key, value_col)
        .agg(count("*").alias("copies"))
    )
    ranked = (
        Timeline.of(counts, key, [value_col])
        .with_running("up_to", col("copies"))
        .with_total("total", col("copies"))
    )
    middle_values = ranked.rows.where(
        "2 * (up_to - copies) <= total AND total <= 2 * up_to"
    )
    median = (F.min(value_col) + F.max(value_col)).cast("double") / 2
    return middle_values.groupBy(*key).agg(median.alias("median"))


def approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate integers into an array of approximate quantiles, each an actual input value.

    Unlike ``percentile_approx``, this does not convert the values to doubles.
    """
    sketch = kll_sketch_agg_bigint(value, _SKETCH_SIZE)
    return kll_sketch_get_quantile_bigint(sketch, lit(list(probabilities)))
