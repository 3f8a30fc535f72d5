"""DuckDB reference SQL for the baseline model evaluation queries."""

from sightline.plans.sql.features import SPLIT_CTES, rating_features_sql

REGRESSION_METRICS = f"""
WITH {SPLIT_CTES},
predictions AS (
    SELECT rating, (SELECT avg(rating) FROM training) AS training_mean, user_avg_rating AS user_mean,
        attraction_avg_rating AS attraction_mean
    FROM ({rating_features_sql("held_out")})
),
errors AS (
    SELECT predictor, count(*) AS test_rows, var_pop(rating) AS variance, avg(pow(rating - predicted, 2)) AS mse,
        avg(abs(rating - predicted)) AS mae
    FROM predictions UNPIVOT (predicted FOR predictor IN (training_mean, user_mean, attraction_mean))
    GROUP BY predictor
)
SELECT predictor, test_rows, CASE WHEN variance > 0 THEN 1 - mse / variance ELSE (mse < 1e-24)::INTEGER END AS r2,
    mse, mae
FROM errors
"""

COLD_START_REPORT = f"""
WITH {SPLIT_CTES}
SELECT user_known, attraction_known, count(rating) AS visits, count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT attraction_id) AS distinct_attractions,
    sqrt(avg(pow(rating - (SELECT avg(rating) FROM training), 2))) AS fallback_rmse
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) mixes(user_known, attraction_known)
LEFT JOIN ({rating_features_sql("held_out")}) USING (user_known, attraction_known)
GROUP BY user_known, attraction_known
"""

_BASELINE_MODE_CTES = f"""
{SPLIT_CTES},
usual AS (
    SELECT user_id, visit_mode AS usual_mode FROM training GROUP BY user_id, visit_mode
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, visit_mode) = 1
),
overall AS (SELECT visit_mode AS overall_mode FROM training GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
outcomes AS (
    SELECT visit_mode AS actual, coalesce(usual_mode, overall_mode) AS predicted
    FROM held_out LEFT JOIN usual USING (user_id), overall
),
modes(mode) AS (SELECT actual FROM outcomes UNION SELECT predicted FROM outcomes)
"""

CONFUSION_MATRIX = f"""
WITH {_BASELINE_MODE_CTES}
SELECT a.mode AS actual_mode, p.mode AS predicted_mode,
    (SELECT count(*) FROM outcomes WHERE actual = a.mode AND predicted = p.mode) AS visits
FROM modes a, modes p
"""

CLASSIFICATION_REPORT = f"""
WITH {_BASELINE_MODE_CTES},
per_mode AS (
    SELECT mode::VARCHAR AS label,
        coalesce(avg((actual = predicted)::INTEGER) FILTER (predicted = mode), 0) AS p,
        coalesce(avg((actual = predicted)::INTEGER) FILTER (actual = mode), 0) AS r,
        CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f, count(*) FILTER (actual = mode) AS n
    FROM modes, outcomes GROUP BY mode
)
SELECT label, p AS precision, r AS recall, f AS f1, n::BIGINT AS support,
    (SELECT avg((actual = predicted)::INTEGER) FROM outcomes) AS accuracy
FROM (
    SELECT * FROM per_mode
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM per_mode
    UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n) FROM per_mode
)
WHERE n IS NOT NULL
"""
