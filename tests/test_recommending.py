"""Test ranking against a brute-force reference, using coarse factor values to produce ties."""

import math
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from sightline.operators.scoring import (
    Factors,
    repair_and_explode_factors,
    score_pairs,
    sweep_alpha,
)
from sightline.workspace import stage
from tests.helpers import to_sorted_tuples

RNG = np.random.default_rng(11)
USER_FACTORS = {user_id: RNG.integers(0, 3, 4) / 2 for user_id in range(-3, 40)}
ATTRACTION_FACTORS = {2**40 + 7 * i: RNG.integers(-1, 3, 4) / 2 for i in range(300)}
CONTENT_SCORES = {
    attraction_id: 1 + attraction_id % 5 for attraction_id in ATTRACTION_FACTORS
}
STRANGER, SEEN_ALL, SEEN_NEARLY_ALL = 99, 0, 1
HISTORY = [
    (user_id, int(attraction_id))
    for user_id in USER_FACTORS
    for attraction_id in RNG.choice(list(ATTRACTION_FACTORS)[2:], 30)
]
HISTORY += [(SEEN_ALL, attraction_id) for attraction_id in ATTRACTION_FACTORS] + [
    (SEEN_NEARLY_ALL, attraction_id) for attraction_id in list(ATTRACTION_FACTORS)[2:]
]


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_interactions_df(spark, rows):
    return table(spark, **dict(zip(["user_id", "attraction_id", "rating"], zip(*rows))))


@pytest.fixture
def factors(spark):
    user_factors_df = table(spark, user_id=USER_FACTORS, factors=USER_FACTORS.values())
    return Factors(
        user_factors_df,
        table(
            spark, attraction_id=ATTRACTION_FACTORS, factors=ATTRACTION_FACTORS.values()
        ),
        fallback=3.5,
    )


@pytest.fixture
def content(spark):
    return table(
        spark,
        attraction_id=CONTENT_SCORES,
        content_score=map(float, CONTENT_SCORES.values()),
    )


def compute_exact_score(user_id, attraction_id, alpha):
    if user_id not in USER_FACTORS:
        return CONTENT_SCORES[attraction_id]
    weight = Fraction(str(alpha))
    return (
        weight * Fraction(USER_FACTORS[user_id] @ ATTRACTION_FACTORS[attraction_id])
        + (1 - weight) * CONTENT_SCORES[attraction_id]
    )


def recommend_brute_force(user_id, top_n, alpha, history=frozenset(HISTORY)):
    unseen_ids = [
        attraction_id
        for attraction_id in ATTRACTION_FACTORS
        if (user_id, attraction_id) not in history
    ]
    return sorted(
        unseen_ids,
        key=lambda attraction_id: (
            -compute_exact_score(user_id, attraction_id, alpha),
            attraction_id,
        ),
    )[:top_n]


def test_each_score_has_its_own_cold_start_rule(spark):
    user_factors_df = table(spark, user_id=[1, 2], factors=[[2.0], [math.inf]])
    model = Factors(
        user_factors_df, table(spark, attraction_id=[10], factors=[[2.0]]), fallback=3.0
    )
    content_scores_df = table(spark, attraction_id=[10, 11], content_score=[2.0, 1.0])
    assert to_sorted_tuples(
        score_pairs(
            make_interactions_df(spark, [(1, 10), (1, 11), (2, 10), (3, 10)]),
            model,
            content_scores_df,
        )
    ) == [
        (1, 10, True, 4.0, 2.0, pytest.approx(3.4)),
        (1, 11, False, 3.0, 1.0, 1.0),
        (2, 10, True, 3.0, 2.0, pytest.approx(2.7)),
        (3, 10, False, 3.0, 2.0, 2.0),
    ]


def test_repairs_and_flags_non_finite_factor_entries(spark):
    entries_df = repair_and_explode_factors(
        table(spark, id=[4], factors=[[0.5, math.nan, -math.inf, 1e8]])
    )
    assert to_sorted_tuples(entries_df) == [
        (4, 0, 0.5, False),
        (4, 1, 1e-8, True),
        (4, 2, -1e8, True),
        (4, 3, 1e8, False),
    ]


def test_sweep_recovers_alpha_used_to_generate_ratings(spark, factors, content):
    pairs = [(user_id, attraction_id) for user_id, attraction_id in HISTORY[:200]] + [
        (STRANGER, 2**40)
    ]
    ratings = [(*pair, float(compute_exact_score(*pair, 0.3))) for pair in pairs]
    sweep_results = to_sorted_tuples(
        sweep_alpha(
            make_interactions_df(spark, [*ratings, (5, -1, 4.0)]), factors, content
        )
    )
    assert [row[0] for row in sweep_results if row[-1]] == [30] and len(
        sweep_results
    ) == 11
    for alpha_percent, test_rows, mse, mae, _ in sweep_results:
        errors = np.array(
            [
                float(compute_exact_score(user_id, attraction_id, alpha_percent / 100))
                - rating
                for user_id, attraction_id, rating in ratings
            ]
        )
        assert (test_rows, mse, mae) == pytest.approx(
            (len(ratings), np.mean(errors**2), np.mean(abs(errors)))
        )
