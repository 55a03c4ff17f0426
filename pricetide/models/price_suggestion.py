"""NOK price prediction from item names, used to check the listed prices of new items."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from pricetide.models.store import ModelStore, fit_with_convergence_check
from pricetide.operators.conversion import with_converted_price
from pricetide.operators.keyed import first_per_key
from pricetide.session import run_concurrently
from pricetide.sources.changes import FEED_ORDER, parse_valid_changes
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows
from pricetide.sources.warehouse import Warehouse

MODEL = "price_suggestion"
QUALITY_REPORT = "price_suggestion_quality"
_WORD_BUCKETS = 1 << 15
# Logs of the minimum and maximum NOK prices that currency conversion can produce.
_LOG_PRICE_RANGE = (-4.6, 32.2)


def fit_name_model(prices: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log price on name tokens. Return None if no price is positive.

    Listings are averaged by name and weighted by their count, which gives the same fit while the
    solver iterates over distinct names only.
    """
    training_df = checkpoint_rows(
        prices.where("price_in_nok > 0")
        .groupBy("item")
        .agg(avg(log("price_in_nok")).alias("label"), count("*").alias("listings"))
    )
    if training_df.isEmpty():
        return None
    feature_stages = [
        RegexTokenizer(
            inputCol="item", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
    ]
    ridge = LinearRegression(
        weightCol="listings", regParam=0.01, solver="l-bfgs", maxIter=20
    )
    ridge_model = fit_with_convergence_check(
        ridge, PipelineModel(feature_stages).transform(training_df)
    )
    return PipelineModel([*feature_stages, ridge_model])


def with_suggestion(items: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``suggested_nok``, predicted from ``item`` alone."""
    if model is None:
        return items.withColumn("suggested_nok", lit(None).cast("double"))
    low, high = map(lit, _LOG_PRICE_RANGE)
    suggestion = exp(least(greatest("prediction", low), high))
    return model.transform(items).select(
        *items.columns, suggestion.alias("suggested_nok")
    )


def get_new_items(changes: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the name and NOK price from the first change for each id not yet in ``prices``."""
    listings = changes.select("id", "item", "price", "currency", *FEED_ORDER)
    new_items = first_per_key(listings, ["id"], FEED_ORDER).join(
        prices, "id", "left_anti"
    )
    return with_converted_price(new_items, rates, "listed_nok").select(
        "id", "item", "listed_nok"
    )


def compute_suggestion_error(suggestions: DataFrame) -> DataFrame:
    """Return one row with the median absolute log ratio of suggested to listed prices."""
    error = F.abs(log("suggested_nok") - log("listed_nok"))
    return suggestions.where("listed_nok > 0").agg(
        count("*").alias("item_count"),
        percentile_approx(error, 0.5).alias("median_log_error"),
    )


def suggest_new_prices(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Fit and save the model on the stored items, score the new ones, and report the error."""
    prices = warehouse.prices.read()
    rates = warehouse.rates.read()
    model, new_items = run_concurrently(
        warehouse.spark,
        lambda: fit_name_model(with_converted_price(prices, rates)),
        lambda: checkpoint_rows(
            get_new_items(parse_valid_changes(records), prices, rates)
        ),
    )
    suggestions = with_suggestion(new_items, model)
    if model is not None:
        run_concurrently(
            warehouse.spark,
            lambda: ModelStore(warehouse, MODEL).save(model),
            lambda: warehouse.report(
                QUALITY_REPORT, compute_suggestion_error(suggestions)
            ),
        )
    return suggestions


def new_item_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new item's listed NOK price and the price predicted from its name."""
    data = Dataset(spark, data_dir)
    return suggest_new_prices(data.fresh_warehouse(), data.price_changes)
