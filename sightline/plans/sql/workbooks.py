"""DuckDB reference SQL for the master table built from workbooks. Reads parsed rows from the ``sheet_rows`` view."""

from sightline.plans.sql.cleaning import NUMERIC_RATING, VISIT_DATE, join_lookups_sql

WORKBOOK_MASTER = join_lookups_sql(f"""
SELECT file_name, sheet_row, transaction_id, user_id, visit_year, visit_month, visit_mode, attraction_id,
    {NUMERIC_RATING} AS rating, {VISIT_DATE} AS visit_date
FROM (
    SELECT * FROM sheet_rows JOIN visit_workbooks USING (file_name)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY uploaded_at, file_name, sheet_row) = 1
)
WHERE {NUMERIC_RATING} BETWEEN 1 AND 5 AND visit_year IS NOT NULL AND visit_month IS NOT NULL
""")

# Deduplicate each lookup table, keeping the first row per ID. Reads the ``lookup_rows`` and ``lookup_uploads`` views.
WORKBOOK_LOOKUP_QUERIES = {
    table: f"""
    SELECT {projection} FROM lookup_rows JOIN lookup_uploads USING (table_name, file_name)
    WHERE table_name = '{table}' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at, file_name, sheet_row) = 1
    """
    for table, projection in {
        "travelers": "id AS user_id, parent_id AS city_id, name AS segment, budget",
        "attractions": "id AS attraction_id, parent_id AS attraction_city_id, type_id AS attraction_type_id,"
        " name AS attraction_name",
        "attraction_types": "id AS attraction_type_id, name AS attraction_type",
        "cities": "id AS city_id, name AS city_name, parent_id AS country_id",
        "countries": "id AS country_id, name AS country_name, parent_id AS region_id",
        "regions": "id AS region_id, name AS region_name, parent_id AS continent_id",
        "continents": "id AS continent_id, name AS continent_name",
        "visit_modes": "id AS visit_mode_id, name AS visit_mode_name",
    }.items()
}
