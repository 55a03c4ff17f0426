"""NOT NULL and primary key constraints, which Parquet tables do not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_if, isnull, raise_error


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job if any of ``columns`` contains a null.

    Apply it last: the optimizer could reorder it with a later filter or join, so that it checks
    rows that would have been dropped.
    """
    errors = {name: raise_error(f"required column {name} is null") for name in columns}
    return df.withColumns(
        {name: coalesce(name, error) for name, error in errors.items()}
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count the nulls in each column as ``null_<column>``, grouped by ``per``."""
    null_counts = (count_if(isnull(name)).alias(f"null_{name}") for name in columns)
    return df.groupBy(*per).agg(*null_counts)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).where("row_count > 1")
