"""Quality classifier tests. Both the clean and the deliberately garbled texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm.pu_learning import estimate_prior, fit_classifier, fit_discriminator
from pricetide.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from pricetide.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import (
    make_documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support.rows import collect_sorted, create_df


def generate_sentence(seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(150)]


def test_text_statistics_for_short_null_and_blank_text():
    stats = compute_text_statistics(pa.array([None, "Ab Ab Ab Ab #1\n", " "]))
    assert np.isnan(stats[[0, 2]]).all()
    expected = [4 / 15, 1 / 15, 0, 1 / 15, 1 / 15, 2, 4 / 5, 1 / 5, 3 / 5, 1 / 3, 0]
    assert dict(zip(STATISTICS, stats[1])) == pytest.approx(
        dict(zip(STATISTICS, expected))
    )


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_pu_learning_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < prior
    unlabelled = rng.normal(size=(6000, 3)) + np.outer(~is_positive, [6, 0, -5])
    positives = rng.normal(size=(2000, 3))
    discriminator = fit_discriminator(positives, unlabelled[:4000])
    histograms = (
        np.histogram(discriminator.scores(features), 200, (0, 1))[0]
        for features in (positives, unlabelled)
    )
    estimated_prior = estimate_prior(*histograms)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    held_out_scores = fit_classifier(
        positives, unlabelled[:4000], estimated_prior
    ).scores(unlabelled[4000:])
    assert np.mean((held_out_scores >= QUALITY_THRESHOLD) == is_positive[4000:]) > 0.96


def test_filters_garbled_text_and_handles_edge_case_rows(spark):
    texts = [" ".join(generate_sentence(seed)) for seed in range(800)]
    texts += ["$$$ ".join(generate_sentence(seed)) for seed in range(100)]
    texts += [" ".join(generate_sentence(seed)[:9] * 20).upper() for seed in range(100)]
    trusted_df = create_df(
        spark, "doc_id long", [(n,) for n in (*range(0, 800, 3), 0, None, -1)]
    )
    classifier = QualityClassifier.fit(
        with_clashing_columns(make_documents(spark, [*texts, None])), trusted_df, 900
    )
    assert classifier.prior == pytest.approx(0.8, abs=0.05)
    accepted = {
        doc_id
        for (doc_id,) in collect_sorted(
            classifier.keep_good(make_documents(spark, texts)), "doc_id"
        )
    }
    assert max(accepted) < 800 and len(accepted) >= 792

    long_text = " ".join(
        word for seed in range(2000) for word in generate_sentence(seed)
    )
    rows = [
        (None, texts[0]),
        (None, texts[0]),
        (1, long_text),
        (2, ""),
        (3, None),
        (4, "\n"),
    ]
    accepted = classifier.keep_good(
        with_clashing_columns(
            create_df(spark, "doc_id long, text string", rows), "score"
        )
    )
    assert collect_sorted(accepted, "doc_id", "score") == [
        (None, "mine"),
        (None, "mine"),
        (1, "mine"),
    ]
    assert preserves_clashing_columns(accepted)


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_non_blank_text_passes_without_trusted_documents(spark, texts):
    docs_df = make_documents(spark, texts)
    classifier = QualityClassifier.fit(docs_df, docs_df.where("doc_id = 1"))
    scores = collect_sorted(docs_df.select("doc_id", classifier.score("text")))
    assert scores == [(0, QUALITY_THRESHOLD), (1, 0.0)][: len(texts)]
