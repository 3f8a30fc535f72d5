"""DuckDB reference SQL for persisted incremental outputs that have no equivalent batch query."""

from sightline.plans.sql.cleaning import CLEAN_VISITS, CLEANED_MASTER

MASTER_WITH_BATCH_YEAR = f"""
SELECT m.*, year(make_timestamp(epoch_us(v.loaded_at)))::INTEGER AS batch_year
FROM ({CLEANED_MASTER}) m JOIN visits v USING (source_row)
"""

MONTHLY_ATTRACTION_RATINGS = f"""
SELECT attraction_id, visit_date, count(*) AS visits, avg(rating) AS avg_rating
FROM ({CLEAN_VISITS}) WHERE attraction_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY attraction_id, visit_date
"""
