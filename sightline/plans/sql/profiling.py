"""DuckDB reference SQL for the profiling and data quality queries."""

from sightline.plans.sql.cleaning import CLEAN_VISITS, CLEANED_MASTER, KEYED_VISITS
from sightline.plans.sql.features import SPLIT_CTES

MASTER_SUMMARY = f"""
SELECT count(*) AS visits, 25 AS column_count, count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT attraction_id) AS distinct_attractions
FROM ({CLEANED_MASTER})
"""

RATING_DESCRIPTION = f"""
SELECT count(*) AS visits, avg(rating) AS mean, stddev_samp(rating) AS stddev, min(rating) AS min_rating,
    quantile_cont(rating, 0.25) AS q1, median(rating) AS median, quantile_cont(rating, 0.75) AS q3,
    max(rating) AS max_rating
FROM ({CLEAN_VISITS})
"""

MISSING_VALUE_REPORT = f"""
SELECT (row_number() OVER (ORDER BY missing DESC, column_name))::INTEGER AS rank, column_name, missing
FROM (SELECT count(*) - count(COLUMNS(*)) FROM ({CLEANED_MASTER})) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
QUALIFY rank <= 10
"""

_JOINS = (
    ("travelers", "user_id", "user_id"),
    ("attractions", "attraction_id", "attraction_id"),
    ("attraction_types", "attraction_type_id", "attraction_type_id"),
    ("cities", "attraction_city_id", "city_id"),
    ("countries", "country_id", "country_id"),
    ("regions", "region_id", "region_id"),
    ("continents", "continent_id", "continent_id"),
    ("visit_modes", "visit_mode", "visit_mode_id"),
)

JOIN_COVERAGE_REPORT = f"WITH master AS MATERIALIZED ({CLEANED_MASTER})" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) - count(m.{foreign_key}) AS null_key, count(t.{primary_key}) AS matched,
        count(m.{foreign_key}) - count(t.{primary_key}) AS unmatched,
        count(DISTINCT m.{foreign_key}) - count(DISTINCT t.{primary_key}) AS unmatched_keys
    FROM master m LEFT JOIN {table} t ON t.{primary_key} = m.{foreign_key}
    """ for table, foreign_key, primary_key in _JOINS
)

ROW_LOSS_REPORT = f"""
WITH {SPLIT_CTES}
SELECT *, coalesce(lag(kept) OVER (ORDER BY stage_no) - kept, 0) AS lost
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS kept FROM visits
    UNION ALL SELECT 2, 'first_copy', count(DISTINCT transaction_id) FROM visits
    UNION ALL SELECT 3, 'valid_rating', count(*) FROM ({CLEAN_VISITS})
    UNION ALL SELECT 4, 'has_keys', count(*) FROM ({KEYED_VISITS})
    UNION ALL SELECT 5, 'complete', count(*) FROM split_rows
    UNION ALL SELECT 6, 'train', count(*) FROM training
)
"""
