"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from sightline.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = range(3)

# Score used to mask out a disallowed tag, e.g. in the padding after a short sequence.
_FORBIDDEN_SCORE = -60.0
_MIN_FEATURE_COUNT = 6


@dataclass(frozen=True)
class ChainCrf:
    """A CRF where feature f adds ``weights[0, f]`` to a token's BEGIN score and ``weights[1, f]`` to its INSIDE score.

    OUTSIDE scores zero and is the implicit start and end tag. ``transitions[a, b]`` scores tag a followed by b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        l2: float = 0.3,
        steps: int = 60,
    ) -> Self:
        """Maximise the conditional likelihood of ``tags``, a (sequences, tokens) matrix padded with -1.

        ``features`` has a third axis holding each token's feature ids, which must be less than ``num_features``.
        """
        token_mask = tags >= 0
        gold = np.maximum(tags, OUTSIDE)
        # Rare features are not trained. They all map to one extra index whose weight is fixed at zero.
        frequent = np.flatnonzero(
            np.bincount(features[token_mask].ravel(), minlength=num_features)
            >= _MIN_FEATURE_COUNT
        )
        feature_to_index = np.full(num_features, len(frequent))
        feature_to_index[frequent] = np.arange(len(frequent))
        indices = feature_to_index[features[token_mask]].T.copy()
        padded_gold = np.pad(gold, ((0, 0), (1, 1)))
        gold_transitions = np.bincount(
            (3 * padded_gold[:, :-1] + padded_gold[:, 1:]).ravel(), minlength=9
        )
        gold_tags = gold[token_mask] == np.array([[BEGIN], [INSIDE]])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.array(
                [
                    np.append(row, 0).take(indices).sum(axis=0)
                    for row in np.split(params[9:], 2)
                ]
            )
            emissions = np.full((2, *tags.shape), _FORBIDDEN_SCORE)
            emissions[:, token_mask] = scores
            log_partition, marginals, expected_transitions = forward_backward(
                emissions, params[:9].reshape(3, 3)
            )
            loss = (
                log_partition
                - scores[gold_tags].sum()
                - params[:9] @ gold_transitions
                + l2 / 2 * params @ params
            )
            errors = marginals[:, token_mask] - gold_tags
            weight_grads = (
                sum(np.bincount(col, error, len(frequent) + 1) for col in indices)[:-1]
                for error in errors
            )
            return (
                loss,
                np.concatenate(
                    [expected_transitions.ravel() - gold_transitions, *weight_grads]
                )
                + l2 * params,
            )

        best_params = minimize(objective, np.zeros(9 + 2 * len(frequent)), steps=steps)
        weights = np.zeros((2, num_features), np.float32)
        weights[:, frequent] = np.split(best_params[9:], 2)
        return cls(weights, best_params[:9].reshape(3, 3))

    def spans(
        self, emissions: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Viterbi-decode the sequences delimited by ``bounds`` and yield each span's first and last token index."""
        candidates = np.flatnonzero(self._may_be_tagged(emissions))
        breaks = (np.diff(candidates) > 1) | np.isin(candidates[1:], bounds)
        for segment in np.split(candidates, np.flatnonzero(breaks) + 1):
            tags = np.array([OUTSIDE, *self.viterbi(emissions[:, segment]), OUTSIDE])
            in_span = tags[1:-1] != OUTSIDE
            is_start = in_span & ((tags[1:-1] == BEGIN) | (tags[:-2] == OUTSIDE))
            yield from zip(
                segment[is_start].tolist(),
                segment[in_span & (tags[2:] != INSIDE)].tolist(),
            )

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the highest-scoring tag path for one sequence."""
        best_scores = np.array([0.0, -np.inf, -np.inf])
        backpointers = []
        for scores in np.pad(emissions, ((1, 0), (0, 1))).T:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + scores
        tags = [OUTSIDE]
        for prev_tags in reversed(backpointers[1:]):
            tags.append(int(prev_tags[tags[-1]]))
        return tags[:0:-1]

    def _may_be_tagged(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask that is False where the best path must be OUTSIDE, so the sequence can be split there.

        A run of tagged tokens is on the best path only if it scores at least as high as tagging them all
        OUTSIDE. Prefix sums give each token an upper bound on the gain of the best run containing it.
        """
        relative_scores = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        inner_gain = relative_scores[1:, 1:].max()
        boundary_gain = (
            relative_scores[OUTSIDE, 1:].max()
            + relative_scores[1:, OUTSIDE].max()
            - inner_gain
        )
        prefix_sums = np.concatenate(
            [[0.0], np.cumsum(np.maximum(*emissions) + inner_gain, dtype=np.float64)]
        )
        max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_run_gain + boundary_gain > -1e-3


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, the tag marginals and the expected transition counts.

    ``emissions`` and the marginals have shape (2, sequences, tokens), with BEGIN and INSIDE on the first axis.
    """
    # Pad each end with a token that can only be OUTSIDE, and transpose to (tokens, tags, sequences).
    scores = np.pad(emissions, ((0, 0), (0, 0), (1, 1)), constant_values=-np.inf)
    scores = np.ascontiguousarray(
        np.pad(scores, ((1, 0), (0, 0), (0, 0))).transpose(2, 0, 1)
    )
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores)
    transition_potentials = np.exp(transitions)
    alpha = potentials.copy()
    beta = np.ones_like(potentials)
    scales = np.ones_like(max_scores)
    for t in range(1, len(potentials)):
        alpha[t] *= transition_potentials.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    expected_counts = np.zeros((3, 3))
    for t in range(len(potentials) - 1, 0, -1):
        weighted_beta = potentials[t] * beta[t] / scales[t]
        beta[t - 1] = transition_potentials @ weighted_beta
        expected_counts += transition_potentials * (alpha[t - 1] @ weighted_beta.T)
    return (
        float(np.log(scales).sum() + max_scores.sum()),
        (alpha * beta)[1:-1, 1:].transpose(1, 2, 0),
        expected_counts,
    )
