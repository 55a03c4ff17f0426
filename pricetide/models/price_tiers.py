"""Price tiers: k-means on the logarithm of the NOK price.

One-dimensional k-means can be solved exactly, whereas Lloyd's algorithm may converge to a poor
local optimum. Spark aggregates the prices into a fine-grained histogram, and dynamic programming
finds the optimal grouping of its bins. Bins are split until the within-bin error is negligible.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, try_element_at, var_pop

from pricetide.models.store import ModelStore
from pricetide.reports.price_list import read_priced_items
from pricetide.sources.warehouse import Warehouse

_CUTS_PER_PASS = 512
# Capping the within-bin share of the total error keeps the error within 1.17 times the optimum.
_MAX_SHARE_INSIDE_BINS = 0.005


@dataclass(frozen=True)
class PriceTiers:
    """The lower bound of each tier after the first, and the geometric mean of every tier."""

    boundaries: list[float]
    centres: list[float]

    def assign(self, priced_items: DataFrame) -> DataFrame:
        """Filter to rows with a positive price and add a 1-based ``tier`` and ``tier_centre``."""
        boundary_flags = (
            (_price_as_double() >= bound).cast("int") for bound in self.boundaries
        )
        tiered = priced_items.where(_price_as_double() > 0).withColumn(
            "tier", sum(boundary_flags, lit(1))
        )
        centres = lit(self.centres).cast("array<double>")
        return tiered.withColumn("tier_centre", try_element_at(centres, col("tier")))


def fit_tiers(priced_items: DataFrame, n_tiers: int = 5) -> PriceTiers:
    """Fit ``n_tiers`` tiers to positive ``price_in_nok`` values, at most one per distinct price."""
    prices = priced_items.select(_price_as_double().alias("price")).where("price > 0")
    bin_edges = np.geomspace(1e-2, 1e14, 2 * _CUTS_PER_PASS)
    while True:
        bins = _build_histogram(prices, bin_edges)
        if bins.empty:
            return PriceTiers([], [])
        starts, between_sse = _find_optimal_grouping(bins, min(n_tiers, len(bins)))
        splittable_bins = bins[bins["low"] < bins["high"]]
        within_sse = splittable_bins["scatter"].sum()
        converged = (
            within_sse <= _MAX_SHARE_INSIDE_BINS * (within_sse + between_sse)
            and len(bins) >= n_tiers
        )
        if converged or splittable_bins.empty:
            break
        worst_bins = splittable_bins.nlargest(16, "scatter")
        new_edges = np.geomspace(
            worst_bins["low"], worst_bins["high"], _CUTS_PER_PASS // len(worst_bins)
        )
        bin_edges = np.union1d(bins["low"], new_edges)

    weights = bins["items"].to_numpy()
    sums = (bins["items"] * bins["mean"]).to_numpy()
    centres = np.exp(np.add.reduceat(sums, starts) / np.add.reduceat(weights, starts))
    return PriceTiers(bins["low"].iloc[starts[1:]].tolist(), centres.tolist())


def _price_as_double() -> Column:
    return col("price_in_nok").cast("double")


def _build_histogram(prices: DataFrame, bin_edges: np.ndarray) -> pd.DataFrame:
    """Return one row of statistics per non-empty bin, sorted by price."""
    bucketizer = Bucketizer(
        splits=[-np.inf, *bin_edges, np.inf], inputCol="price", outputCol="bin"
    )
    bins = (
        bucketizer.transform(prices)
        .groupBy("bin")
        .agg(
            count("*").alias("items"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            avg(log("price")).alias("mean"),
            (var_pop(log("price")) * count("*")).alias("scatter"),
        )
    )
    return pd.DataFrame(sorted(bins.collect()), columns=bins.columns)


def _find_optimal_grouping(
    bins: pd.DataFrame, n_groups: int
) -> tuple[list[int], float]:
    """Return the start index of each group of consecutive bins, and the between-bin squared error."""
    weights = bins["items"].to_numpy(float)
    means = bins["mean"].to_numpy()
    n_bins = len(bins)
    # cost[g, j]: minimum error of the first j bins in g groups; the last begins at start[g, j].
    cost = np.full((n_groups + 1, n_bins + 1), np.inf)
    start = np.zeros((n_groups + 1, n_bins + 1), int)
    cost[0, 0] = 0.0
    for end in range(1, n_bins + 1):
        weight = weights[:end][::-1]
        offset = means[:end][::-1] - means[end - 1]
        sse = np.cumsum(weight * offset**2) - np.cumsum(
            weight * offset
        ) ** 2 / np.cumsum(weight)
        candidates = cost[:-1, :end] + sse[::-1]
        cost[1:, end], start[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )
    starts = [n_bins]
    for group in range(n_groups, 0, -1):
        starts.append(int(start[group, starts[-1]]))
    return starts[:0:-1], float(cost[n_groups, n_bins])


def price_tier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save five price tiers across all currencies, and assign each item to a tier."""
    priced_items = read_priced_items(spark, data_dir).select("id", "price_in_nok")
    tiers = fit_tiers(priced_items)
    ModelStore(Warehouse.fresh(spark), "price_tiers").save_parameters(asdict(tiers))
    return tiers.assign(priced_items)
