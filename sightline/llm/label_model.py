"""A generative weak-supervision model of labelling function (LF) votes, given a mostly unobserved label."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from sightline.llm.fitting import minimize, sigmoid

# Prior accuracy of an LF that fires alone, weighted as one document.
_PRIOR_ACCURACY = 0.9
# Caps on the total weight of unlabelled documents: absolute, and as a fraction of the labelled count.
_UNLABELLED_WEIGHT = 5000
_UNLABELLED_PER_LABEL = 0.25
_CORRELATION_PENALTY = 2.0
_RATE_PENALTY = 0.002


@dataclass(frozen=True)
class LabelModel:
    """Given label y, LF j fires with log odds ``rates[y, j]``, plus ``correlations[i, j]`` if an earlier LF i fired.

    Correlations are L1-regularised, so they are non-zero only for pairs that are conditionally dependent
    given the label. Two redundant LFs then count roughly as one. ``prior`` is the log odds of label 1,
    and ``accuracies`` holds each LF's precision: the probability of label 1 when it fires.
    """

    prior: float
    rates: np.ndarray
    correlations: np.ndarray
    accuracies: np.ndarray | None = None

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Maximise the likelihood of rows of ``votes`` observed ``counts`` times, with ``labels`` 0, 1 or NaN.

        The total weight of unlabelled rows is capped, so a larger corpus improves the estimated vote pattern
        frequencies without outweighing the labels or the L1 penalty.
        """
        num_lfs = votes.shape[1]
        unlabelled = np.isnan(labels)
        weight_cap = min(
            _UNLABELLED_WEIGHT,
            _UNLABELLED_PER_LABEL * counts[~unlabelled].sum() or np.inf,
        )
        weights = counts / np.where(
            unlabelled, max(counts[unlabelled].sum() / weight_cap, 1), 1
        )
        # Prior pseudo-counts: each LF firing alone once, plus a no-vote row with label 0 and their combined weight.
        one_hot = np.eye(num_lfs)
        votes = np.vstack([votes, one_hot, one_hot, np.zeros(num_lfs)])
        weights = np.concatenate(
            [
                weights,
                np.repeat([_PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY], num_lfs),
                [num_lfs],
            ]
        )
        labels = np.concatenate([labels, np.repeat([1, 0], num_lfs), [0]])
        label_mask = np.where([labels == 1, labels == 0], -np.inf, 0)
        dependency_mask = np.triu(np.ones((num_lfs, num_lfs)), 1)

        def unpack(params: np.ndarray) -> Self:
            rates, correlations = np.split(params[1:], [2 * num_lfs])
            return cls(
                params[0],
                rates.reshape(2, num_lfs),
                correlations.reshape(num_lfs, num_lfs),
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            log_joint = model._log_joint(votes) + label_mask
            log_likelihood = np.logaddexp(*log_joint)
            weighted_posterior = weights * np.exp(log_joint - log_likelihood)
            residuals = weighted_posterior[:, :, None] * (
                sigmoid(model._log_odds(votes)) - votes
            )
            gradient = [
                [weights.sum() * sigmoid(model.prior) - weighted_posterior[1].sum()],
                (residuals.sum(axis=1) + _RATE_PENALTY * model.rates).ravel(),
                (votes.T @ residuals.sum(axis=0) * dependency_mask).ravel(),
            ]
            return _RATE_PENALTY / 2 * np.sum(
                model.rates**2
            ) - weights @ log_likelihood, np.concatenate(gradient)

        # Initialise by assuming that each vote halves the probability of label 0.
        soft_labels = np.where(np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels)
        soft_counts = weights * np.array([1 - soft_labels, soft_labels])
        rates = np.log(soft_counts @ votes / (soft_counts @ (1 - votes) + 1))
        x0 = np.concatenate(
            [
                np.diff(np.log(soft_counts.sum(axis=1) + 1)),
                rates.ravel(),
                np.zeros(num_lfs**2),
            ]
        )
        fitted = unpack(
            minimize(
                objective, x0, _CORRELATION_PENALTY * (np.arange(len(x0)) > 2 * num_lfs)
            )
        )
        accuracies = weights * fitted.posterior(votes) @ votes / (weights @ votes)
        return cls(fitted.prior, fitted.rates, fitted.correlations, accuracies)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        log_negative, log_positive = self._log_joint(votes.astype(float))
        return sigmoid(log_positive - log_negative)

    def _log_odds(self, votes: np.ndarray) -> np.ndarray:
        return self.rates[:, None, :] + votes @ self.correlations

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        log_odds = self._log_odds(votes)
        log_prior = -np.logaddexp(0, [self.prior, -self.prior])
        return log_prior[:, None] + (votes * log_odds - np.logaddexp(0, log_odds)).sum(
            axis=2
        )
