"""Predict which changes will be recorded over an hour late and therefore risk being dropped."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    try_divide,
    weekday,
    zeroifnull,
)

from pricetide.functions.utc import utc_date, utc_hour
from pricetide.models.store import ModelStore, fit_with_convergence_check
from pricetide.session import run_concurrently
from pricetide.sources.changes import is_slow, parse_valid_changes
from pricetide.sources.dataset import Dataset
from pricetide.sources.scratch import checkpoint_rows
from pricetide.sources.warehouse import Warehouse

MODEL = "slow_changes"
QUALITY_REPORT = "slow_change_quality"
# Each row has five features, so the vocabulary size is at most 5 / _MIN_FEATURE_FRACTION.
_MIN_FEATURE_FRACTION = 0.002
_MIN_FEATURE_ROWS = 10


def build_categorical_features() -> Column:
    """Build the ``name=value`` features known at change time. Only frequent ids affect the model."""
    values = {
        "id": col("id"),
        "currency": col("currency"),
        "hour": utc_hour("updated_at"),
        "weekday": weekday(utc_date("updated_at")),
        "price_band": floor(log1p(F.abs("price"))),
    }
    return array(
        *(concat(lit(f"{name}="), v.cast("string")) for name, v in values.items())
    )


def fit_slow_change_model(changes: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the frequent features of parsed changes.

    Rows with the same frequent features and label are aggregated into one weighted example, so the
    solver's input size depends on the number of features rather than the number of changes.
    """
    examples = changes.select(
        build_categorical_features().alias("traits"),
        is_slow().cast("int").alias("label"),
    )
    n_rows, n_slow = examples.agg(count("*"), zeroifnull(F.sum("label"))).first()
    feature_counts = (
        examples.select(explode("traits").alias("trait")).groupBy("trait").count()
    )
    frequent_features = feature_counts.where(
        col("count") >= max(_MIN_FEATURE_ROWS, _MIN_FEATURE_FRACTION * n_rows)
    )
    vocabulary = sorted(row.trait for row in frequent_features.collect())
    if not vocabulary or n_slow in (0, n_rows):
        base_rate_sql = f"SELECT *, {(n_slow + 1) / (n_rows + 2)}D AS slow_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=base_rate_sql)])

    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "traits", "features")
    selected_features = F.filter(
        "traits", lambda feature: feature.isin(vocabulary)
    ).alias("traits")
    weighted_examples = checkpoint_rows(
        examples.groupBy(selected_features, "label").count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.003, maxIter=30, tol=1e-5
    )
    return PipelineModel(
        [
            encoder,
            fit_with_convergence_check(
                regression, encoder.transform(weighted_examples)
            ),
        ]
    )


def with_slow_probability(changes: DataFrame, model: PipelineModel) -> DataFrame:
    scored = model.transform(changes.withColumn("traits", build_categorical_features()))
    if "slow_probability" not in scored.columns:
        scored = scored.withColumn(
            "slow_probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(*changes.columns, "slow_probability")


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with class counts and ROC AUC, truncating probabilities to four decimals."""
    score_bins = scored.groupBy(
        floor(col("slow_probability") * 10_000).alias("step")
    ).agg(count_if("is_slow").alias("slow"), count_if(~col("is_slow")).alias("prompt"))
    negatives_below = F.sum("prompt").over(Window.orderBy("step")) - col("prompt") / 2
    return score_bins.withColumn("wins", col("slow") * negatives_below).agg(
        F.sum("slow").alias("slow_rows"),
        F.sum("prompt").alias("prompt_rows"),
        try_divide(F.sum("wins"), F.sum("slow").cast("double") * F.sum("prompt")).alias(
            "auc"
        ),
    )


def is_held_out(records: DataFrame, training_percent: int = 80) -> Column:
    """Return a predicate matching the files after the first ``training_percent``, sorted by name."""
    # Collects only one name per file, comparable to listing the feed directory.
    file_names = sorted(
        row.file_name for row in records.select("file_name").distinct().collect()
    )
    first_held_out = file_names[len(file_names) * training_percent // 100 :][:1]
    return col("file_name") >= first_held_out[0] if first_held_out else lit(False)


def train_and_score_holdout(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Train on the earlier files, score the holdout files, and save the model and its metrics."""
    changes, held_out = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_rows(
            parse_valid_changes(records).drop("item", "created_at")
        ),
        lambda: is_held_out(records),
    )
    model = fit_slow_change_model(changes.where(~held_out))
    scored = with_slow_probability(changes.where(held_out), model).select(
        "line_id", is_slow().alias("is_slow"), "slow_probability"
    )
    run_concurrently(
        warehouse.spark,
        lambda: ModelStore(warehouse, MODEL).save(model),
        lambda: warehouse.report(QUALITY_REPORT, compute_roc_auc(scored)),
    )
    return scored


def slow_change_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each change in the last 20% of files is recorded late."""
    return train_and_score_holdout(
        Warehouse.fresh(spark), Dataset(spark, data_dir).price_changes
    )
