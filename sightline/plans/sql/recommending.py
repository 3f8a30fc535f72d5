"""DuckDB reference SQL for the recommendation queries that do not require a trained model."""

from sightline.plans.sql.features import SPLIT_CTES

POPULAR_ATTRACTIONS = f"""
WITH {SPLIT_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, attraction_id))::INTEGER AS rank, attraction_id, attraction_name,
    count(*) AS ratings
FROM training GROUP BY attraction_id, attraction_name
QUALIFY rank <= 5
"""

SELECTABLE_USERS = f"""
WITH {SPLIT_CTES}
SELECT user_id, count(DISTINCT attraction_id) AS rated_attractions,
    row_number() OVER (ORDER BY user_id) - 1 AS position,
    (SELECT count(DISTINCT attraction_id) FROM training) - count(DISTINCT attraction_id) AS candidates
FROM training GROUP BY user_id
"""

REQUESTED_USER_HISTORY = f"""
WITH {SPLIT_CTES}
SELECT transaction_id, user_id, attraction_id, attraction_name, visit_date, rating
FROM training WHERE user_id IN (SELECT user_id FROM rec_requests)
"""
