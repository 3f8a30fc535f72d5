"""A sparse rule ensemble (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
A lasso logistic regression selects a small subset, which is compiled into a single column expression.
"""

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

from sightline.functions.hashing import SEED
from sightline.llm.fitting import SparseBinaryMatrix, fit_logistic, sigmoid

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleSettings:
    """Training hyperparameters.

    Each tree samples half of the statistics. The lasso penalty grows with rule length, so ties favour shorter rules.
    """

    trees: int = 40
    depth: int = 3
    min_leaf: int = 3
    learning_rate: float = 0.3
    lasso: float = 0.3
    seed: int = SEED


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds of label 1 are ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        statistics: Statistics,
        labels: np.ndarray,
        settings: RuleSettings = RuleSettings(),
    ) -> Self:
        """Fit the ensemble. Empty or single-class data yields no rules, and the score is the smoothed positive rate."""
        candidates = list(dict.fromkeys(_propose_rules(statistics, labels, settings)))
        # Rows that match the same rules are aggregated before fitting. The empty rule matches every row.
        matches = np.column_stack(
            [
                _evaluate_rule(rule, statistics, len(labels))
                for rule in [*candidates, ()]
            ]
        )
        packed = np.packbits(matches, axis=1)
        patterns, pattern_ids, totals = np.unique(
            packed, axis=0, return_inverse=True, return_counts=True
        )
        distinct = np.unpackbits(patterns, axis=1)[:, : len(candidates)]
        features = SparseBinaryMatrix(*np.nonzero(distinct), distinct.shape)
        penalties = np.array(
            [settings.lasso * math.sqrt(len(rule)) for rule in candidates]
        )
        positives = np.bincount(pattern_ids, labels, len(totals))
        intercept, weights = fit_logistic(features, positives, totals, penalties)
        return cls(
            intercept,
            {
                rule: float(weight)
                for rule, weight in zip(candidates, weights)
                if weight
            },
        )

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over columns named after the statistics."""
        log_odds = lit(self.intercept)
        for rule, weight in self.rules.items():
            predicate = reduce(
                operator.and_,
                (condition.holds(col(condition.statistic)) for condition in rule),
            )
            log_odds += when(predicate, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        ranked = sorted(self.rules.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def _propose_rules(
    statistics: Statistics, labels: np.ndarray, settings: RuleSettings
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on the logistic loss and yield the path to every non-root node."""
    if len(np.unique(labels)) < 2:
        return
    rng = np.random.default_rng(settings.seed)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(settings.trees):
        sampled_names = rng.permutation(list(statistics))[
            : math.ceil(len(statistics) / 2)
        ].tolist()
        probabilities = sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes: list[Rule] = [()]
        for path in nodes:
            in_node = _evaluate_rule(path, statistics, len(labels))
            best = (0.0, "", 0.0)
            for name in sampled_names if len(path) < settings.depth else ():
                idx = sort_indices[name][in_node[sort_indices[name]]]
                gain, threshold = _best_split(
                    statistics[name][idx],
                    residuals[idx],
                    hessians[idx],
                    settings.min_leaf,
                )
                best = max(best, (gain, name, threshold))
            gain, name, threshold = best
            if gain > 1e-3:
                nodes += [
                    (*path, Condition(name, above, threshold))
                    for above in (False, True)
                ]
            else:
                log_odds[in_node] += (
                    settings.learning_rate
                    * residuals[in_node].sum()
                    / (hessians[in_node].sum() + 1)
                )
        yield from map(_simplify_rule, nodes[1:])


def _best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the gain and midpoint threshold of the best split of sorted values, using a Newton step on each side."""
    splits = np.flatnonzero(np.diff(values))
    splits = splits[(splits >= min_leaf - 1) & (splits < len(values) - min_leaf)]
    if not len(splits):
        return 0.0, 0.0
    cum_r = np.cumsum(residuals)
    cum_h = np.cumsum(hessians)
    gains = cum_r[splits] ** 2 / (cum_h[splits] + 1) + (
        cum_r[-1] - cum_r[splits]
    ) ** 2 / (cum_h[-1] - cum_h[splits] + 1)
    split = splits[gains.argmax()]
    return float(gains.max() - cum_r[-1] ** 2 / (cum_h[-1] + 1)), float(
        values[split : split + 2].mean()
    )


def _evaluate_rule(rule: Rule, statistics: Statistics, n_rows: int) -> np.ndarray:
    masks = (condition.holds(statistics[condition.statistic]) for condition in rule)
    return reduce(operator.and_, masks, np.ones(n_rows, bool))


def _simplify_rule(path: Rule) -> Rule:
    """Keep only the last, and therefore tightest, bound in the path for each statistic and direction."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))
