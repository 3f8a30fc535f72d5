"""DuckDB reference SQL for the preprocessing queries."""

from sightline.plans.sql.cleaning import KEYED_MASTER, KEYED_VISITS, TEXT_COLUMNS

_IMPUTED_NUMERIC_COLUMNS = (
    "visit_mode",
    "city_id_x",
    "budget",
    "attraction_city_id",
    "attraction_type_id",
    "city_id_y",
    "country_id",
    "region_id",
    "continent_id",
)
_LABEL_EXPRS = {
    "visit_mode": r"regexp_replace(visit_mode::VARCHAR, '\.0$', '')",
    **{
        name: name
        for name in ("continent_name", "country_name", "region_name", "attraction_type")
    },
}
_FEATURE_EXPRS = {
    "user_avg_rating": "avg(rating::DECIMAL(18, 12)) OVER (PARTITION BY user_id)",
    "user_total_visits": "count(*) OVER (PARTITION BY user_id)",
    "user_active_years": "count(DISTINCT visit_year) OVER (PARTITION BY user_id)",
    "user_unique_attractions": "count(DISTINCT attraction_id) OVER (PARTITION BY user_id)",
    "attraction_avg_rating": "avg(rating::DECIMAL(18, 12)) OVER (PARTITION BY attraction_id)",
    "attraction_total_visits": "count(*) OVER (PARTITION BY attraction_id)",
}
_SCALED_COLUMNS = ("rating", *_FEATURE_EXPRS)

_FEATURE_PROJECTION = ", ".join(
    f"({expr})::DOUBLE AS {name}" for name, expr in _FEATURE_EXPRS.items()
)
_IMPUTE_PROJECTION = ", ".join(
    [
        *(f"coalesce({name}, 'unknown') AS {name}" for name in TEXT_COLUMNS),
        *(
            f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}"
            for name in _IMPUTED_NUMERIC_COLUMNS
        ),
    ]
)
_IMPUTED_MASTER = f"SELECT * REPLACE ({_IMPUTE_PROJECTION}) FROM ({KEYED_MASTER})"
_ENCODE_AND_SCALE_PROJECTION = ", ".join(
    [
        *(
            f"CASE WHEN {name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {expr}) - 1 END::INTEGER AS {name}"
            for name, expr in _LABEL_EXPRS.items()
        ),
        *(
            f"""CASE WHEN stddev_pop({name}) OVER () < 1e-12 THEN 0
            ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
            for name in _SCALED_COLUMNS
        ),
    ]
)

USER_FEATURES = f"""
SELECT user_id, avg(rating) AS user_avg_rating, count(*) AS user_total_visits,
    count(DISTINCT visit_year) AS user_active_years, count(DISTINCT attraction_id) AS user_unique_attractions
FROM ({KEYED_VISITS}) GROUP BY user_id
"""

ATTRACTION_FEATURES = f"""
SELECT attraction_id, avg(rating) AS attraction_avg_rating, count(*) AS attraction_total_visits
FROM ({KEYED_VISITS}) GROUP BY attraction_id
"""

_FILL_VALUES = {
    **{name: f"median({name}::DOUBLE), NULL" for name in _IMPUTED_NUMERIC_COLUMNS},
    **dict.fromkeys(TEXT_COLUMNS, "NULL, 'unknown'"),
}
_NULL_STATS = " UNION ALL ".join(
    f"SELECT '{name}', count(*) - count({name}), {fill_exprs} FROM m"
    for name, fill_exprs in _FILL_VALUES.items()
)

IMPUTATION_VALUES = f"""
WITH m AS MATERIALIZED ({KEYED_MASTER})
SELECT * FROM ({_NULL_STATS}) gaps(column_name, missing, fill_number, fill_text) WHERE missing > 0
"""

_UNPIVOTED_LABELS = " UNION ALL ".join(
    f"SELECT '{name}', {expr} FROM filled" for name, expr in _LABEL_EXPRS.items()
)

LABEL_CODE_MAPS = f"""
WITH filled AS MATERIALIZED ({_IMPUTED_MASTER})
SELECT column_name, label, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INTEGER AS code,
    count(*) AS visits
FROM ({_UNPIVOTED_LABELS}) cells(column_name, label)
WHERE label IS NOT NULL
GROUP BY column_name, label
"""

SCALER_MOMENTS = f"""
SELECT column_name, avg(value) AS mean, CASE WHEN stddev_pop(value) < 1e-12 THEN 1 ELSE stddev_pop(value) END AS scale
FROM (SELECT rating, {_FEATURE_PROJECTION} FROM ({KEYED_VISITS})) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

PROCESSED_MASTER = f"SELECT * REPLACE ({_ENCODE_AND_SCALE_PROJECTION}) FROM (SELECT *, {_FEATURE_PROJECTION} FROM ({_IMPUTED_MASTER}))"

_HISTORY_IMPUTE_PROJECTION = ", ".join(
    [
        *(f"coalesce({name}, 'unknown') AS {name}" for name in TEXT_COLUMNS),
        *(
            f"coalesce({name}, (SELECT median({name}::DOUBLE) FROM m WHERE old)) AS {name}"
            for name in _IMPUTED_NUMERIC_COLUMNS
        ),
    ]
)
_HISTORY_FEATURE_PROJECTION = ", ".join(
    f"""CASE WHEN {name.split("_")[0]}_known THEN ({expr.replace(" OVER", " FILTER (old) OVER")})::DOUBLE
    ELSE {"avg(rating) FILTER (old) OVER ()" if name.endswith("rating") else 1} END AS {name}"""
    for name, expr in _FEATURE_EXPRS.items()
)
_HISTORY_ENCODE_AND_SCALE_PROJECTION = ", ".join(
    [
        *(
            f"""(list_position((SELECT list_sort(list_distinct(list({expr}))) FROM enriched WHERE old), {expr}) - 1
            )::INTEGER AS {name}"""
            for name, expr in _LABEL_EXPRS.items()
        ),
        *(
            f"""({name} - avg({name}) FILTER (old) OVER ()) / CASE WHEN stddev_pop({name}) FILTER (old) OVER () < 1e-12
            THEN 1 ELSE stddev_pop({name}) FILTER (old) OVER () END AS {name}"""
            for name in _SCALED_COLUMNS
        ),
    ]
)

PROCESSED_BATCHES = f"""
WITH m AS MATERIALIZED (
    SELECT keyed.*, epoch(loaded_at) < epoch(TIMESTAMP '2024-01-01') AS old
    FROM ({KEYED_MASTER}) keyed JOIN visits USING (source_row)
), filled AS (
    SELECT * REPLACE ({_HISTORY_IMPUTE_PROJECTION}), bool_or(old) OVER (PARTITION BY user_id) AS user_known,
        bool_or(old) OVER (PARTITION BY attraction_id) AS attraction_known
    FROM m
), enriched AS MATERIALIZED (SELECT *, {_HISTORY_FEATURE_PROJECTION} FROM filled)
SELECT * EXCLUDE (old, user_known, attraction_known) REPLACE ({_HISTORY_ENCODE_AND_SCALE_PROJECTION}),
    if(old, 'history', 'new') AS batch, user_known, attraction_known
FROM enriched
"""
