"""Document quality classifier trained from trusted documents, with no negative labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnan, lit, shiftrightunsigned, xxhash64

from pricetide.llm.batches import wrap_input_row, map_values
from pricetide.llm.pu_learning import (
    RampModel,
    estimate_prior,
    fit_classifier,
    fit_discriminator,
)
from pricetide.llm.text_statistics import STATISTICS, compute_text_statistics
from pricetide.sources.scratch import measured, scratch_scope

QUALITY_THRESHOLD = 0.5
_SCORE_BINS, _FOLDS = 200, 3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and its class prior. If ``model`` is None, any text with words passes."""

    model: RampModel | None
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_df: DataFrame, sample_size: int = 10_000
    ) -> "QualityClassifier":
        """Fit with the ``doc_id`` values in ``trusted_df`` as positives and all docs as unlabelled.

        Features and the class prior are computed over the whole corpus. The weights are fitted on
        hash-based samples of at most ``sample_size`` trusted and ``sample_size`` unlabelled rows.
        Null, unmatched and duplicate IDs in ``trusted_df`` have no effect. If fewer than three
        trusted texts contain words, no model is fitted and every text with words scores
        ``QUALITY_THRESHOLD``.
        """
        labels_df = trusted_df.select("doc_id", lit(True).alias("trusted")).distinct()
        features = map_values("text", _compute_feature_lists, "array<double>").alias(
            "statistics"
        )
        with scratch_scope():
            features_df = measured(
                docs.select("doc_id", features)
                .where(~isnan(col("statistics")[0]))
                .join(labels_df, "doc_id", "left")
            )
            positives = _sample_by_hash(features_df.where("trusted"), sample_size)
            if len(positives) < _FOLDS:
                return cls(None, 1.0)
            unlabelled = _sample_by_hash(features_df, sample_size)
            prior = _estimate_cross_fitted_prior(features_df, positives, unlabelled)
        return cls(fit_classifier(positives, unlabelled, prior), prior)

    def score(self, text: Column | str) -> Column:
        """Score the quality of a whole text from 0 to 1. Null text or text with no words gets 0."""
        return map_values(text, self._scores, "double")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``QUALITY_THRESHOLD``, with no shuffle."""
        scored_df = wrap_input_row(docs, [], score=self.score("text"))
        return scored_df.where(col("score") >= QUALITY_THRESHOLD).select("row.*")

    def _scores(self, texts: pa.Array) -> np.ndarray:
        features = compute_text_statistics(texts)
        scores = self.model.scores(features) if self.model else QUALITY_THRESHOLD
        return np.where(np.isnan(features[:, 0]), 0.0, scores)


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        compute_text_statistics(texts).ravel(), len(STATISTICS)
    )


def _to_feature_matrix(feature_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(feature_lists).to_numpy().reshape(-1, len(STATISTICS))


def _sample_by_hash(df: DataFrame, sample_size: int) -> np.ndarray:
    """Return the feature matrix of the ``sample_size`` rows with the smallest hashes.

    Pre-filtering avoids having every task send ``sample_size`` rows.
    """
    uniform = shiftrightunsigned(xxhash64("doc_id", "statistics"), 11) / 2.0**53
    candidates_df = df.where(uniform * df.count() < 2 * sample_size + 100)
    return _to_feature_matrix(
        candidates_df.orderBy(uniform).limit(sample_size).toArrow()["statistics"]
    )


def _estimate_cross_fitted_prior(
    df: DataFrame, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the prior by scoring held-out positives and the corpus with each fold's model."""
    fold = np.arange(len(positives)) % _FOLDS
    models = [
        fit_discriminator(positives[fold != n], unlabelled) for n in range(_FOLDS)
    ]

    def bin_scores(model: RampModel, features: np.ndarray) -> np.ndarray:
        return (model.scores(features) * (_SCORE_BINS - 1)).astype(np.int32)

    def bin_scores_per_fold(feature_lists: pa.Array) -> list[np.ndarray]:
        return list(
            np.column_stack(
                [
                    bin_scores(model, _to_feature_matrix(feature_lists))
                    for model in models
                ]
            )
        )

    held_out_bins = np.concatenate(
        [bin_scores(model, positives[fold == n]) for n, model in enumerate(models)]
    )
    binned_df = df.select(
        map_values("statistics", bin_scores_per_fold, "array<int>").alias("bins")
    )
    histogram_df = binned_df.select(explode("bins").alias("bin")).groupBy("bin").count()
    bin_ids, counts = zip(*histogram_df.collect())
    return estimate_prior(
        np.bincount(held_out_bins, minlength=_SCORE_BINS),
        np.bincount(bin_ids, counts, _SCORE_BINS),
    )
