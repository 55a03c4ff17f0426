"""Estimate one consistent value per currency from each run's noisy, incomplete rate matrix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import rate_matrix
from pricetide.schemas import NOK
from pricetide.sources.dataset import Dataset
from pricetide.sources.responses import build_run_rate_matrices


def fit_currency_values(responses: DataFrame) -> DataFrame:
    """Fit each currency's NOK value per run, using least squares on the log exchange rates.

    Only currencies connected to NOK by a chain of quotes get a value. Retries are deduplicated to
    one quote per pair first, so a task solves a single rate matrix regardless of the run's size.
    """

    def fit_run(matrix: pa.Table) -> pa.Table:
        codes, base, target = rate_matrix.encode_currency_codes(matrix, first=[NOK])
        quote_counts = np.bincount(np.concatenate([base, target]), minlength=len(codes))
        is_connected = rate_matrix.is_connected_to_first(base, target) & (
            quote_counts > 0
        )
        log_rates = (
            np.log(matrix["exchange_rate"].cast(pa.float64()).to_numpy())
            * is_connected[base]
        )
        return pa.table(
            {
                "run_id": pa.repeat(matrix["run_id"][0], is_connected.sum()),
                "currency": codes.filter(is_connected),
                "nok_value": np.exp(
                    rate_matrix.fit_differences(base, target, log_rates)[is_connected]
                ),
                "quote_count": quote_counts[is_connected],
            }
        )

    schema = "run_id bigint, currency string, nok_value double, quote_count bigint"
    return (
        build_run_rate_matrices(responses)
        .groupBy("run_id")
        .applyInArrow(fit_run, schema)
    )


def consistent_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's rate matrix into one NOK value per currency."""
    return fit_currency_values(Dataset(spark, data_dir).rate_responses)
