"""Assign consecutive row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, xxhash64

from pricetide.operators.skew import get_shuffle_partitions


def with_shuffled_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 0 in a deterministic pseudo-random order.

    Rows are ordered by a hash of ``key_cols``, whose leading bits split each group into evenly
    sized buckets. Each bucket is numbered independently and offset by the row count of the
    preceding buckets. The result does not depend on the bucket count or the input partitioning.
    The input is read twice, and ``group_col`` must not contain nulls.
    """
    key_hash = xxhash64(*key_cols)
    bucketed = df.withColumn(
        "bucket", shiftright(key_hash, 64 - get_shuffle_partitions(df).bit_length())
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("bucket")
    )
    bucket_offsets = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .select(
            group_col, "bucket", (cumulative_count - col("count")).alias("bucket_first")
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, "bucket").orderBy(key_hash, *key_cols)
    )
    return bucketed.join(bucket_offsets, [group_col, "bucket"]).select(
        *df.columns, (col("bucket_first") + bucket_row_number - 1).alias(output_col)
    )
