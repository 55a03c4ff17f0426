"""Single-pass estimates over the change feed. Only fixed-size sketches are shuffled, never rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from pricetide.operators.quantiles import approx_quantiles
from pricetide.operators.timeline import Timeline
from pricetide.sources.changes import recording_lag, parse_changes
from pricetide.sources.dataset import Dataset

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_LAG_PERCENTILES = (50, 90, 99)
_MERGE_TASKS = 256


def estimate_changed_item_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct id counts per file and cumulatively in file name order."""
    file_sketches = (
        parse_changes(records, "id")
        .groupBy("file_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _REGISTER_BITS).alias("ids"),
        )
    )
    timeline = Timeline.of(
        file_sketches.withColumn("feed", lit(0)), ["feed"], ["file_name"]
    )
    cumulative = timeline.with_running("so_far", col("ids"), hll_union_agg, hll_union)
    return cumulative.rows.select(
        "file_name",
        "row_count",
        hll_sketch_estimate("ids").alias("file_ids"),
        hll_sketch_estimate("so_far").alias("ids_so_far"),
    )


def estimate_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate per-file quantiles of the lag from update to recording time, in microseconds."""
    parsed = parse_changes(records, "updated_at", "system_timestamp")
    lags = parsed.withColumn("lag", recording_lag()).where("lag IS NOT NULL")
    file_stats = lags.groupBy("file_name").agg(
        count("*").alias("lag_count"),
        approx_quantiles(col("lag"), [p / 100 for p in _LAG_PERCENTILES]).alias("lags"),
        F.max("lag").alias("max_lag"),
    )
    quantiles = (
        col("lags")[i].alias(f"lag_p{p}") for i, p in enumerate(_LAG_PERCENTILES)
    )
    return file_stats.select("file_name", "lag_count", *quantiles, "max_lag")


def find_frequent_ids(records: DataFrame, support: float = 0.005) -> DataFrame:
    """Find all ids whose fraction of rows exceeds ``support``, and none below ``support / 2``.

    The sketch error is at most 3.5 / ``capacity`` of the row count, which is under a quarter of
    ``support``, so a threshold of three quarters of ``support`` satisfies both guarantees.
    """
    capacity = int(16 / support)
    ids = parse_changes(records, "id").where("id IS NOT NULL")
    # Merge in two stages so that no single task has to merge a sketch from every input split.
    partial_sketches = ids.groupBy(pmod(spark_partition_id(), lit(_MERGE_TASKS))).agg(
        expr(f"approx_top_k_accumulate(id, {capacity})").alias("sketch"),
        count("*").alias("n"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {int(2 / support)})"
    # Combining zero sketches fails, so group by a constant: empty input then produces no groups.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(top_k_sql).alias("top"), F.sum("n").alias("total_rows")
    )
    top_ids = merged.select(inline("top").alias("id", "estimated_rows"), "total_rows")
    return top_ids.where(col("estimated_rows") > 0.75 * support * col("total_rows"))


def approx_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items changed, per file and cumulatively."""
    return estimate_changed_item_counts(Dataset(spark, data_dir).price_changes)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recording lag quantiles. Long lags cause the watermark filter to drop rows."""
    return estimate_lag_quantiles(Dataset(spark, data_dir).price_changes)


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: items that account for over 0.5% of change feed rows."""
    return find_frequent_ids(Dataset(spark, data_dir).price_changes)
