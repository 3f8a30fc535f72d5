"""DuckDB reference SQL for the train/test split and feature engineering queries."""

from sightline.plans.sql.cleaning import KEYED_MASTER, RELOADED_MASTER

_DIGEST = "md5('42:' || transaction_id)"
_TEXT_FEATURES = ("visit_date", "segment", "attraction_type")
_NUMERIC_FEATURES = (
    "transaction_id",
    "user_id",
    "visit_year",
    "visit_month",
    "visit_mode",
    "attraction_id",
    "city_id_x",
    "budget",
    "attraction_city_id",
    "attraction_type_id",
    "city_id_y",
    "country_id",
    "region_id",
    "continent_id",
    "user_avg_rating",
    "user_total_visits",
    "attraction_avg_rating",
    "attraction_popularity",
)

# CTEs for the complete rows and their train and test splits.
SPLIT_CTES = f"""
split_rows AS MATERIALIZED (
    SELECT *, CASE WHEN ('0x' || {_DIGEST}[1:8])::BIGINT % 100 < 20 THEN 'test' ELSE 'train' END AS split
    FROM ({RELOADED_MASTER}) WHERE COLUMNS(*) IS NOT NULL
),
training AS (SELECT * FROM split_rows WHERE split = 'train'),
held_out AS (SELECT * FROM split_rows WHERE split = 'test')
"""


def rating_features_sql(table: str) -> str:
    """Build SQL that adds rating features computed from the ``training`` CTE to ``table``."""
    return f"""
    SELECT r.*,
        coalesce(u.mean, (SELECT avg(rating) FROM training)) AS user_avg_rating,
        coalesce(u.n, 1) AS user_total_visits,
        coalesce(a.mean, (SELECT avg(rating) FROM training)) AS attraction_avg_rating,
        coalesce(a.n, 1) AS attraction_popularity,
        u.n IS NOT NULL AS user_known, a.n IS NOT NULL AS attraction_known
    FROM {table} r
    LEFT JOIN (SELECT user_id, avg(rating) AS mean, count(*) AS n FROM training GROUP BY 1) u USING (user_id)
    LEFT JOIN (SELECT attraction_id, avg(rating) AS mean, count(*) AS n FROM training GROUP BY 1) a
        USING (attraction_id)
    """


def _unpivot_text_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT transaction_id, {index} AS place, '{name}' AS column_name, {name}::VARCHAR AS level FROM {table}"
        for index, name in enumerate(_TEXT_FEATURES)
    )


_FEATURE_CTES = f"""
{SPLIT_CTES},
features AS (
    SELECT (row_number() OVER (ORDER BY level IS NOT NULL, place, level) - 1)::INTEGER AS position,
        concat_ws('_', column_name, level) AS feature, column_name, level
    FROM (
        SELECT unnest(range(18)) AS place, unnest({list(_NUMERIC_FEATURES)}) AS column_name, NULL AS level
        UNION ALL
        SELECT DISTINCT place, column_name, level FROM ({_unpivot_text_sql("split_rows")})
        QUALIFY level > min(level) OVER (PARTITION BY column_name)
    )
)
"""

TRAIN_TEST_SPLIT = f"""
WITH {SPLIT_CTES} SELECT transaction_id, user_id, attraction_id, visit_mode, rating, split FROM split_rows
"""

EXACT_SIZE_SPLIT = f"""
WITH {SPLIT_CTES}
SELECT transaction_id,
    CASE WHEN row_number() OVER (ORDER BY {_DIGEST}, transaction_id) <= ceil(count(*) OVER () / 5)
        THEN 'test' ELSE 'train' END AS split
FROM split_rows
"""

TRAIN_ONLY_FEATURES = f"""
WITH {SPLIT_CTES}
SELECT transaction_id, split, user_id, attraction_id, rating, user_avg_rating, user_total_visits,
    attraction_avg_rating, attraction_popularity, user_known, attraction_known
FROM ({rating_features_sql("split_rows")})
"""

OUT_OF_FOLD_FEATURES = f"""
WITH {SPLIT_CTES},
folded AS (SELECT *, (('0x' || {_DIGEST}[9:16])::BIGINT % 3)::INTEGER AS fold FROM training),
others AS (SELECT user_id, attraction_id, rating, f AS fold FROM folded JOIN range(3) folds(f) ON f <> fold)
SELECT transaction_id, folded.fold,
    coalesce(u.mean, o.mean) AS user_avg_rating, coalesce(u.n, 1) AS user_total_visits,
    coalesce(a.mean, o.mean) AS attraction_avg_rating, coalesce(a.n, 1) AS attraction_popularity
FROM folded
LEFT JOIN (SELECT fold, avg(rating) AS mean FROM others GROUP BY 1) o USING (fold)
LEFT JOIN (SELECT fold, user_id, avg(rating) AS mean, count(*) AS n FROM others GROUP BY 1, 2) u USING (fold, user_id)
LEFT JOIN (SELECT fold, attraction_id, avg(rating) AS mean, count(*) AS n FROM others GROUP BY 1, 2) a
    USING (fold, attraction_id)
"""

FEATURE_COLUMNS = f"WITH {_FEATURE_CTES} SELECT * FROM features"

_ONE_HOT_POSITIONS = ", ".join(
    f"(SELECT position FROM features WHERE column_name = '{name}' AND level = {name}::VARCHAR) AS {name}_position"
    for name in _TEXT_FEATURES
)

ENCODED_FEATURES = f"""
WITH {_FEATURE_CTES}
SELECT {", ".join(_NUMERIC_FEATURES)}, {_ONE_HOT_POSITIONS}, (SELECT count(*) FROM features)::INTEGER AS width, rating, split
FROM ({rating_features_sql("split_rows")})
"""

ALIGNED_NEW_ROWS = f"""
WITH {_FEATURE_CTES},
dropped AS (SELECT * FROM ({KEYED_MASTER}) ANTI JOIN split_rows USING (transaction_id)),
new_rows AS MATERIALIZED ({rating_features_sql("dropped")}),
numbers AS (
    SELECT transaction_id, unnest({list(_NUMERIC_FEATURES)}) AS feature,
        unnest([{", ".join(f"{name}::DOUBLE" for name in _NUMERIC_FEATURES)}]) AS value
    FROM new_rows
)
SELECT transaction_id, position, feature, value FROM numbers JOIN features USING (feature) WHERE value <> 0
UNION ALL
SELECT transaction_id, position, feature, 1 FROM ({_unpivot_text_sql("new_rows")}) JOIN features USING (column_name, level)
"""

_ID_INDEX_CTES = f"""
{SPLIT_CTES},
ids AS (
    SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY min(transaction_id)) - 1 AS idx,
        row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS sorted_position
    FROM (
        SELECT 'user' AS side, user_id AS id, transaction_id FROM training
        UNION ALL SELECT 'attraction', attraction_id, transaction_id FROM training
    )
    GROUP BY side, id
)
"""

ID_INDEX_MAPS = f"WITH {_ID_INDEX_CTES} SELECT * FROM ids"

INDEXED_INTERACTIONS = f"""
WITH {_ID_INDEX_CTES}
SELECT transaction_id, split, u.idx AS user_idx, a.idx AS attraction_idx, rating,
    u.idx IS NOT NULL AND a.idx IS NOT NULL AS warm
FROM split_rows
LEFT JOIN ids u ON u.side = 'user' AND u.id = user_id
LEFT JOIN ids a ON a.side = 'attraction' AND a.id = attraction_id
"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {SPLIT_CTES}
SELECT transaction_id, visit_mode,
    count(*) OVER () / (count(DISTINCT visit_mode) OVER () * count(*) OVER (PARTITION BY visit_mode)) AS weight
FROM training
"""

REPRESENTATIVE_ROWS = f"""
WITH {SPLIT_CTES}
SELECT attraction_id, transaction_id, user_id, visit_date, visit_mode, segment, budget, attraction_type,
    user_avg_rating, user_total_visits, attraction_avg_rating, attraction_popularity
FROM ({rating_features_sql("training")})
QUALIFY transaction_id = min(transaction_id) OVER (PARTITION BY attraction_id)
"""
