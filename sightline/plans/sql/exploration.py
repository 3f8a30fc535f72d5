"""DuckDB reference SQL for the exploratory analysis queries. Each analysis reads from a CTE named ``source``."""

from sightline.plans.sql.cleaning import (
    CLEAN_VISITS,
    CLEANED_MASTER,
    KEYED_VISITS,
    standardize_text_sql,
)
from sightline.plans.sql.preprocessing import PROCESSED_MASTER
from sightline.sources import schemas


def _histogram_sql(value_expr: str, num_bins: int) -> str:
    return f"""
    WITH numbers(x) AS (SELECT ({value_expr})::DOUBLE FROM source),
    edges AS (
        SELECT min(x) - (min(x) = max(x))::INTEGER / 2 AS lo, max(x) + (min(x) = max(x))::INTEGER / 2 AS hi
        FROM numbers HAVING count(*) > 0
    ),
    filled AS (
        SELECT least(floor({num_bins} * (x - lo) / (hi - lo) + 1e-9), {num_bins - 1}) AS b, count(*) AS n
        FROM numbers, edges GROUP BY 1
    )
    SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / {num_bins} AS bin_low,
        lo + (bin + 1) * (hi - lo) / {num_bins} AS bin_high, coalesce(n, 0) AS visits
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM edges) LEFT JOIN filled ON b = bin
    """


def _correlations_sql(schema: dict[str, str]) -> str:
    numeric_columns = [
        name
        for name, dtype in schema.items()
        if dtype in ("int", "bigint", "double") and name != "source_row"
    ]
    shifted_exprs = ", ".join(
        f"({name} - (SELECT min({name}) FROM source))::DOUBLE"
        for name in numeric_columns
    )
    return f"""
    WITH lists AS (SELECT [{shifted_exprs}] AS numbers FROM source UNION ALL SELECT list_resize([NULL], {len(numeric_columns)})),
    firsts AS (SELECT numbers, unnest({numeric_columns}) AS column_a, unnest(numbers) AS a FROM lists)
    SELECT column_a, column_b, count(a + b) AS pairs, nullif(corr(a, b), 'NaN'::DOUBLE) AS r
    FROM (SELECT column_a, a, unnest({numeric_columns}) AS column_b, unnest(numbers) AS b FROM firsts)
    GROUP BY column_a, column_b
    """


_DENSITY = """
WITH s AS (
    SELECT count(*) AS n, min(rating) AS lo, max(rating) AS hi, stddev_samp(rating) * pow(count(*) + 0e0, -0.2) AS h
    FROM source HAVING min(rating) < max(rating)
),
grid AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM s, range(200) points(point)),
curve AS (
    SELECT point, x, n * (hi - lo) / 30 AS area, avg(exp(-pow((x - rating) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
    FROM grid, source GROUP BY ALL
)
SELECT point::INTEGER AS point, x, CASE WHEN d < 1e-12 THEN 0 ELSE d END AS density, density * area AS height FROM curve
"""

_MODE_COUNTS = "SELECT visit_mode, count(*) AS visits FROM source WHERE visit_mode IS NOT NULL GROUP BY visit_mode"

_BOX_STATS = """
WITH boxes AS (
    SELECT visit_mode, quantile_cont(rating, 0.25) AS q1, median(rating) AS median, quantile_cont(rating, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM source GROUP BY visit_mode
)
SELECT visit_mode, count(*) AS visits, q1, median, q3,
    least(q1, min(rating) FILTER (rating BETWEEN low_fence AND high_fence)) AS whisker_low,
    greatest(q3, max(rating) FILTER (rating BETWEEN low_fence AND high_fence)) AS whisker_high,
    count(*) FILTER (rating < low_fence) AS outliers_low, count(*) FILTER (rating > high_fence) AS outliers_high
FROM source JOIN boxes USING (visit_mode)
GROUP BY visit_mode, q1, median, q3
"""


def _with_source_cte(source_sql: str, analysis_sql: str) -> str:
    return f"WITH source AS MATERIALIZED ({source_sql}) SELECT * FROM ({analysis_sql})"


RATING_HISTOGRAM = _with_source_cte(KEYED_VISITS, _histogram_sql("rating", 30))

USER_ACTIVITY_HISTOGRAM = _with_source_cte(
    KEYED_VISITS, _histogram_sql("count(*) OVER (PARTITION BY user_id)", 40)
)

RATING_DENSITY = _with_source_cte(KEYED_VISITS, _DENSITY)

RATING_BOX_STATS = _with_source_cte(KEYED_VISITS, _BOX_STATS)

CORRELATION_MATRIX = _with_source_cte(
    CLEANED_MASTER, _correlations_sql(schemas.CLEANED_MASTER)
)

VISIT_MODE_COUNTS = f"""
SELECT visit_mode, {standardize_text_sql("visit_mode_name")} AS visit_mode_name, visits,
    (row_number() OVER (ORDER BY visits DESC, visit_mode))::INTEGER AS rank
FROM ({_with_source_cte(KEYED_VISITS, _MODE_COUNTS)}) LEFT JOIN visit_modes ON visit_mode_id = visit_mode
"""

TOP_ATTRACTIONS = f"""
SELECT (row_number() OVER (ORDER BY visits DESC, attraction_id))::INTEGER AS rank, attraction_id,
    {standardize_text_sql("attraction_name")} AS attraction_name, {standardize_text_sql("city_name")} AS city_name,
    {standardize_text_sql("country_name")} AS country_name, visits, avg_rating
FROM (SELECT attraction_id, count(*) AS visits, avg(rating) AS avg_rating FROM ({KEYED_VISITS}) GROUP BY 1)
LEFT JOIN attractions USING (attraction_id)
LEFT JOIN cities ON city_id = attraction_city_id
LEFT JOIN countries USING (country_id)
QUALIFY rank <= 10
"""

RATING_VS_POPULARITY = f"""
SELECT popularity, rating, count(*) AS visits
FROM (SELECT rating, count(*) OVER (PARTITION BY attraction_id) AS popularity FROM ({KEYED_VISITS}))
GROUP BY popularity, rating
"""

ORIGIN_DESTINATION_FLOWS = f"""
SELECT h.country_id AS home_country_id, d.country_id AS destination_country_id,
    {standardize_text_sql("h.country_name")} AS home_country, {standardize_text_sql("d.country_name")} AS destination_country,
    count(*) AS visits, count(DISTINCT user_id) AS distinct_users, avg(rating) AS avg_rating
FROM ({CLEAN_VISITS})
JOIN travelers t USING (user_id)
JOIN cities hc ON hc.city_id = t.city_id
JOIN countries h ON h.country_id = hc.country_id
JOIN attractions USING (attraction_id)
JOIN cities dc ON dc.city_id = attraction_city_id
JOIN countries d ON d.country_id = dc.country_id
GROUP BY ALL
"""

_ANALYSES = {
    "rating_histogram": f"SELECT bin AS item, * EXCLUDE (bin) FROM ({_histogram_sql('rating', 30)})",
    "user_activity_histogram": f"SELECT bin AS item, * EXCLUDE (bin) FROM ({_histogram_sql('user_total_visits', 40)})",
    "rating_density": f"SELECT point AS item, x, height FROM ({_DENSITY})",
    "visit_mode_counts": f"SELECT visit_mode AS item, visits FROM ({_MODE_COUNTS})",
    "rating_box_stats": f"SELECT visit_mode AS item, * EXCLUDE (visit_mode) FROM ({_BOX_STATS})",
    "correlation_matrix": f"""
        SELECT column_a || ':' || column_b AS item, r FROM ({_correlations_sql(schemas.PROCESSED_MASTER)})""",
    "top_attractions": """
        SELECT item, visits, row_number() OVER (ORDER BY visits DESC, item) AS rank
        FROM (SELECT DISTINCT attraction_id AS item, attraction_total_visits AS visits FROM source)
        QUALIFY rank <= 10""",
    "rating_vs_popularity": """
        SELECT row_number() OVER (ORDER BY attraction_total_visits, rating) - 1 AS item,
            attraction_total_visits AS popularity, rating, count(*) AS visits
        FROM source GROUP BY attraction_total_visits, rating""",
}

EXPLORATION_REPORT = _with_source_cte(
    PROCESSED_MASTER,
    " UNION ALL ".join(f"""
        SELECT '{name}' AS analysis, item, measure, value
        FROM (SELECT item::VARCHAR AS item, COLUMNS(* EXCLUDE (item))::DOUBLE FROM ({analysis_sql}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
        """ for name, analysis_sql in _ANALYSES.items()),
)
