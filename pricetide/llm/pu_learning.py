"""Positive-unlabelled (PU) learning.

The classifier minimises the non-negative risk estimator of Kiryo et al. (2017). The required class
prior comes from the best-bin estimator of Garg et al. (2021).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

# In each tail of a feature, the ramps span from this tail quantile of the positives to this tail
# quantile of the unlabelled data. The knots split that span into segments.
_POSITIVE_TAIL, _UNLABELLED_TAIL = 0.1, 0.002
_KNOTS = np.array([0, 0.15, 0.4, 1])
# Lower bounds on the span: a multiple of the positives' interquantile range, and an absolute
# minimum that represents a meaningful difference in a proportion.
_SPREADS, _NOTABLE_DIFFERENCE = 4, 0.2
_STEPS, _LEARNING_RATE = 400, 0.1
# Variance of the Gaussian prior on the weights. The regularisation weakens with more positives.
_WEIGHT_VARIANCE = 9.0
# An estimate from few positives is unreliable, so shrink it towards a default class prior under
# which most rows are positive. The weight is a pseudo-count.
_PRESUMED_PRIOR, _PRESUMPTION_WEIGHT = 0.85, 100

# Maps the positive and unlabelled margins to the per-example loss gradients for each group.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RampModel:
    """Additive model in which a feature can only lower the score as it leaves its typical range.

    The bulk of the data is not penalised, which prevents a model fitted on few positives from
    separating them from equally good unlabelled rows.
    """

    statistic: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    penalties: np.ndarray
    bias: float = 0.0

    @classmethod
    def spanning(cls, positives: np.ndarray, unlabelled: np.ndarray) -> "RampModel":
        """Create a zero-penalty model whose ramps span from typical positives to the outliers."""
        inner, outer = (
            np.quantile(features, [[tail], [1 - tail]], axis=0)
            for features, tail in (
                (positives, _POSITIVE_TAIL),
                (unlabelled, _UNLABELLED_TAIL),
            )
        )
        direction = np.array([-1, 1])[:, None, None]
        min_span = np.maximum(_SPREADS * (inner[1] - inner[0]), _NOTABLE_DIFFERENCE)
        span = np.maximum((outer - inner) * direction, min_span)
        knots = inner + direction * span * _KNOTS[:, None]
        begin, end = knots[:, :-1], knots[:, 1:]
        has_width = np.abs(end - begin) > 1e-9
        return cls(
            np.nonzero(has_width)[2],
            begin[has_width],
            end[has_width],
            np.zeros(has_width.sum()),
        )

    def ramps(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features[:, self.statistic] - self.begin) / (self.end - self.begin), 0, 1
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.bias - self.ramps(features) @ self.penalties)


def fit_discriminator(positives: np.ndarray, unlabelled: np.ndarray) -> RampModel:
    """Fit a positive-vs-unlabelled logistic regression, for ranking but not classification."""

    def loss_gradients(
        pos_margins: np.ndarray, unl_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return -_sigmoid(-pos_margins), _sigmoid(unl_margins)

    return _fit_with_adam(positives, unlabelled, loss_gradients)


def estimate_prior(pos_hist: np.ndarray, unl_hist: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data from discriminator score histograms.

    Above a threshold that almost no negative reaches, the unlabelled tail fraction equals the prior
    times the positive tail fraction. The threshold is chosen to minimise that ratio's upper bound.
    Positives must be scored out of sample, or the estimate is biased low.
    """
    tail_fractions = [
        np.cumsum(counts[::-1]) / counts.sum() for counts in (pos_hist, unl_hist)
    ]
    pos_tail, unl_tail = (
        fractions[tail_fractions[0] > 0] for fractions in tail_fractions
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (pos_hist, unl_hist)
    )
    best_bin = ((unl_tail + error_bound) / pos_tail).argmin()
    estimates = min(1.0, unl_tail[best_bin] / pos_tail[best_bin]), _PRESUMED_PRIOR
    return float(np.average(estimates, weights=(pos_hist.sum(), _PRESUMPTION_WEIGHT)))


def fit_classifier(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> RampModel:
    """Minimise ``prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))``.

    ``R+`` and ``R-`` are the mean sigmoid losses for labels 1 and 0. They are bounded, which makes
    predictions robust to small errors in the prior. The second term estimates the loss on
    negatives. Its gradient is zeroed when it goes negative, as that would only reward overfitting.
    """

    def loss_gradients(
        pos: np.ndarray, unl: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pos, unl = _sigmoid(pos), _sigmoid(unl)
        neg_risk_active = float(unl.mean() >= prior * pos.mean())
        return -prior * (1 + neg_risk_active) * pos * (
            1 - pos
        ), neg_risk_active * unl * (1 - unl)

    return _fit_with_adam(positives, unlabelled, loss_gradients)


def _fit_with_adam(
    positives: np.ndarray, unlabelled: np.ndarray, loss_gradients: LossGradientFn
) -> RampModel:
    """Fit with full-batch Adam and linear learning rate decay, keeping penalties non-negative."""
    model = RampModel.spanning(positives, unlabelled)
    x_pos, x_unl = (
        np.column_stack((np.ones(len(features)), -model.ramps(features)))
        for features in (positives, unlabelled)
    )
    weights, moment1, moment2 = np.zeros((3, x_pos.shape[1]))
    for step in range(1, _STEPS + 1):
        pos_grad, unl_grad = loss_gradients(x_pos @ weights, x_unl @ weights)
        gradient = pos_grad @ x_pos / len(x_pos) + unl_grad @ x_unl / len(x_unl)
        gradient += weights / (_WEIGHT_VARIANCE * len(x_pos))
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / (_STEPS + 1)) * update
        np.maximum(weights[1:], 0, out=weights[1:])
    return replace(model, penalties=weights[1:], bias=float(weights[0]))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
