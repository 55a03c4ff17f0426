"""Evaluate expensive column expressions exactly once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, *steps: Mapping[str, Column]) -> DataFrame:
    """Apply each step like ``withColumns``, but prevent later filters from recomputing the columns.

    Predicate pushdown copies projected expressions into the filter, which doubles the cost of
    parsing. Spark does not push down filters on a generator's output, so the columns are produced
    by a single-row generator.
    """
    column_names = df.columns
    for expressions in steps:
        passthrough_cols = [name for name in column_names if name not in expressions]
        computed = struct(*(expr.alias(name) for name, expr in expressions.items()))
        df, column_names = df.select(*passthrough_cols, inline(array(computed))), [
            *passthrough_cols,
            *expressions,
        ]
    return df
