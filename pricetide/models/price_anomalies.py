"""Anomaly scoring for price changes, based on their deviation from normal repricing.

Each change is scored on two log-scale features:

* ``own_move``: the change from the item's previous version, adjusted for a currency switch and for
  sellers' typical exchange-rate pass-through;
* ``peer_gap``: the difference from the median NOK price of all listings with the same name.

Both baselines are fitted on the feed itself, using medians and quantiles for robustness to pricing
errors. The score is the smaller of the two deviations: an error is an outlier on both features,
while its later correction, or a consistently expensive listing, is an outlier on only one.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    regr_slope,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricetide.functions.utc import utc_date, utc_week
from pricetide.models.store import ModelStore
from pricetide.operators.keyed import first_per_key
from pricetide.operators.skew import lookup_join
from pricetide.operators.timeline import Timeline
from pricetide.reports.name_clusters import normalize_name
from pricetide.reports.rate_history import get_dated_quotes
from pricetide.schemas import NOK
from pricetide.sources.changes import FEED_ORDER, build_price_versions
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows, measured
from pricetide.sources.warehouse import Warehouse

MODEL_NAME = "price_anomalies"
ANOMALY_THRESHOLD = 6.0
_MIN_OBSERVATIONS = 3
# The range from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_SPREAD = 0.01
# Larger moves are errors or corrections, so they are excluded from the pass-through estimate.
_ORDINARY_MOVE = 0.4


@dataclass(frozen=True)
class RepricingBaseline:
    pass_through: float
    move_centre: float
    move_spread: float
    gap_centre: float
    gap_spread: float

    def score(self, features: DataFrame) -> DataFrame:
        """Compute ``anomaly_score`` as a robust z-score, with a ``reason`` for anomalous rows."""
        adjusted_move = col("price_move") + self.pass_through * zeroifnull("rate_move")
        history_z = F.abs(adjusted_move - self.move_centre) / self.move_spread
        peer_z = F.abs(col("peer_gap") - self.gap_centre) / self.gap_spread
        not_positive = col("price") <= 0
        score = greatest(
            least(history_z, peer_z),
            when(not_positive, ANOMALY_THRESHOLD).otherwise(0.0),
        )
        reason = (
            when(not_positive, "not_positive")
            .when(score < ANOMALY_THRESHOLD, None)
            .when(history_z.isNull(), "unlike_peers")
            .when(peer_z.isNull(), "unlike_history")
            .otherwise("unlike_history_and_peers")
        )
        return features.select(
            "line_id",
            "id",
            "system_timestamp",
            "price",
            "currency",
            adjusted_move.alias("own_move"),
            "peer_gap",
            score.alias("anomaly_score"),
            reason.alias("reason"),
        )


def fit_baseline(features: DataFrame) -> RepricingBaseline:
    inlier_move = when(F.abs("price_move") < _ORDINARY_MOVE, col("price_move"))
    deciles = (
        percentile_approx(name, [0.1, 0.5, 0.9]) for name in ("price_move", "peer_gap")
    )
    slope, move_deciles, gap_deciles = features.agg(
        regr_slope(inlier_move, "rate_move"), *deciles
    ).first()

    def get_centre_and_spread(quantiles: list[float] | None) -> tuple[float, float]:
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        return median, max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, _MIN_SPREAD)

    # Negate the slope: a seller holding the NOK price steady lowers the price as the currency rises.
    pass_through = min(1.0, max(0.0, -(slope or 0.0)))
    return RepricingBaseline(
        pass_through,
        *get_centre_and_spread(move_deciles),
        *get_centre_and_spread(gap_deciles),
    )


def build_repricing_features(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute ``price_move``, ``rate_move`` and ``peer_gap`` for each change, null if unavailable.

    Each change is compared with the latest version strictly before its timestamp. When several
    versions share a timestamp, the first in feed order is used as the previous version.
    """
    key = ["id", "system_timestamp"]
    product = xxhash64(normalize_name("item")).alias("product")
    log_price = log(greatest(col("price").cast("double"), lit(0.01)))
    listings = versions.select(*key, "price", "currency", product, *FEED_ORDER)
    log_prices = measured(
        _with_log_rate(listings, responses).withColumns(
            {"log_price": log_price, "log_nok": log_price + col("log_rate")}
        )
    )
    history = first_per_key(log_prices, key, FEED_ORDER).withColumn(
        "is_history", lit(True)
    )
    changes = log_prices.where("line_id IS NOT NULL").withColumn(
        "is_history", lit(False)
    )
    combined = changes.unionByName(history).drop("file_name")
    timeline = Timeline.of(
        combined, ["id"], ["system_timestamp", "is_history", "line_id"]
    )
    price_state = struct("currency", "log_price", "log_rate", "log_nok")
    valid_state = when(col("is_history") & (col("price") > 0), price_state)
    changes_with_previous = timeline.with_previous("old", valid_state).rows.where(
        "NOT is_history"
    )

    def compute_delta(name: str) -> Column:
        return col(name) - col("old")[name]

    same_currency = col("currency") == col("old.currency")
    price_move = when(same_currency, compute_delta("log_price")).otherwise(
        compute_delta("log_nok")
    )
    medians = _compute_median_log_prices(timeline.rows.where("is_history"))
    return lookup_join(
        changes_with_previous, medians, ["product"], row_id="line_id", how="left"
    ).select(
        "line_id",
        *key,
        "price",
        "currency",
        price_move.alias("price_move"),
        when(same_currency, compute_delta("log_rate")).alias("rate_move"),
        (col("log_nok") - col("typical")).alias("peer_gap"),
    )


def _compute_median_log_prices(log_prices: DataFrame) -> DataFrame:
    """Compute the median log NOK price per product.

    Each item contributes at most one observation per week, however often it is repriced.
    """
    item_weeks = log_prices.where("price > 0").groupBy(
        "product", "id", utc_week("system_timestamp")
    )
    products = (
        item_weeks.agg(avg("log_nok").alias("vote"))
        .groupBy("product")
        .agg(
            percentile_approx("vote", 0.5, 100).alias("typical"),
            count("vote").alias("votes"),
        )
    )
    return products.where(col("votes") >= _MIN_OBSERVATIONS).drop("votes")


def _with_log_rate(versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the log NOK rate as of each version's date, clamped to the quoted date range.

    Uses a rolling median over five quoted days so that a bad quote does not cause false anomalies.
    """
    log_rate = percentile_approx(log("exchange_rate"), 0.5, 100).alias("log_rate")
    median_rates = get_dated_quotes(responses).groupBy("currency", "day").agg(log_rate)
    currency_window = Window.partitionBy("currency").orderBy("day")
    rate_intervals = median_rates.withColumns(
        {
            "log_rate": percentile_approx("log_rate", 0.5).over(
                currency_window.rowsBetween(-2, 2)
            ),
            "until": coalesce(lead("day").over(currency_window) - 1, "day"),
        }
    )
    days = explode(sequence("day", "until")).alias("day")
    daily_rates = measured(rate_intervals.select("currency", "log_rate", days))
    date_ranges = daily_rates.groupBy("currency").agg(
        F.min("day").alias("since"), F.max("day").alias("until")
    )

    clamped_day = least(greatest(utc_date("system_timestamp"), "since"), "until")
    dated_versions = versions.join(date_ranges, "currency", "left").withColumn(
        "day", clamped_day
    )
    rate = when(col("currency") == NOK, 0.0).otherwise(col("log_rate"))
    joined = dated_versions.join(daily_rates, ["currency", "day"], "left")
    return joined.select(*versions.columns, rate.alias("log_rate"))


def score_changes(
    warehouse: Warehouse, versions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Fit and save the feed's repricing baseline, then score its changes against it."""
    features = checkpoint_rows(build_repricing_features(versions, responses))
    baseline = fit_baseline(features)
    ModelStore(warehouse, MODEL_NAME).save_parameters(asdict(baseline))
    return baseline.score(features)


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid price change with an anomaly score, and a reason if flagged for review."""
    data = Dataset(spark, data_dir)
    versions = build_price_versions(data.prices, data.price_changes)
    return score_changes(Warehouse.fresh(spark), versions, data.rate_responses)
