"""Log-linear trend forecasts of each currency's daily rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    log,
    regr_slope,
    sequence,
    unix_date,
)

from pricetide.reports.rate_history import compute_daily_medians
from pricetide.sources.dataset import Dataset


def forecast_linear_trend(
    levels: DataFrame, horizon_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each currency's log levels and extrapolate from its last day."""
    x, y = unix_date("day"), log("level")
    trends = levels.groupBy("currency").agg(
        count("*").alias("day_count"),
        F.max("day").alias("last_day"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        regr_slope(y, x).alias("slope"),
    )
    last_day = col("last_day")
    forecast_days = trends.where(col("day_count") >= min_days).withColumn(
        "forecast_date", explode(sequence(last_day + 1, last_day + horizon_days))
    )
    rate = expr("exp(mean_y + slope * (unix_date(forecast_date) - mean_x))")
    return forecast_days.select(
        "currency", "forecast_date", rate.alias("forecast_rate"), "day_count"
    )


def nok_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currency's NOK rate one week ahead."""
    return forecast_linear_trend(
        compute_daily_medians(Dataset(spark, data_dir).rate_responses)
    )
