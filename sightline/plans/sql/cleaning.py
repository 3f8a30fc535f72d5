"""DuckDB reference SQL for the cleaning queries."""

from sightline.sources import schemas

_SPACE = r"[\t\n\v\f\r ]"
_UNICODE_SPACE = r"[\t\n\v\f\r\x{85}\p{Z}]"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

NUMERIC_RATING = (
    f"TRY_CAST(regexp_extract(rating, '^{_SPACE}*({_DECIMAL}){_SPACE}*$', 1) AS DOUBLE)"
)
VISIT_DATE = """CASE WHEN visit_year BETWEEN 1000 AND 9999 AND visit_month BETWEEN 1 AND 12
    THEN make_date(visit_year, visit_month, 1) END"""

TEXT_COLUMNS = (
    "segment",
    "attraction_name",
    "attraction_type",
    "city_name",
    "country_name",
    "region_name",
    "continent_name",
    "visit_mode_name",
)


def standardize_text_sql(column: str) -> str:
    return f"lower(regexp_replace({column}, '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g'))"


def join_lookups_sql(visits_sql: str) -> str:
    """Build SQL that left-joins the given visits query to the eight lookup tables."""
    return f"""
    SELECT v.*, t.city_id AS city_id_x, t.segment, CASE WHEN isfinite(t.budget) THEN t.budget END AS budget,
        a.attraction_city_id, a.attraction_type_id, {standardize_text_sql("a.attraction_name")} AS attraction_name,
        {standardize_text_sql("y.attraction_type")} AS attraction_type,
        c.city_id AS city_id_y, {standardize_text_sql("c.city_name")} AS city_name,
        c.country_id, {standardize_text_sql("n.country_name")} AS country_name,
        n.region_id, {standardize_text_sql("r.region_name")} AS region_name,
        r.continent_id, {standardize_text_sql("o.continent_name")} AS continent_name,
        {standardize_text_sql("m.visit_mode_name")} AS visit_mode_name
    FROM ({visits_sql}) v
    LEFT JOIN travelers t ON t.user_id = v.user_id
    LEFT JOIN attractions a ON a.attraction_id = v.attraction_id
    LEFT JOIN attraction_types y ON y.attraction_type_id = a.attraction_type_id
    LEFT JOIN cities c ON c.city_id = a.attraction_city_id
    LEFT JOIN countries n ON n.country_id = c.country_id
    LEFT JOIN regions r ON r.region_id = n.region_id
    LEFT JOIN continents o ON o.continent_id = r.continent_id
    LEFT JOIN visit_modes m ON m.visit_mode_id = v.visit_mode
    """


CLEAN_VISITS = f"""
SELECT source_row, transaction_id, user_id, visit_year, visit_month, visit_mode, attraction_id,
    {NUMERIC_RATING} AS rating, {VISIT_DATE} AS visit_date
FROM (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_row) = 1)
WHERE {NUMERIC_RATING} BETWEEN 1 AND 5
"""

CLEANED_MASTER = join_lookups_sql(CLEAN_VISITS)

RELOADED_MASTER = f"""
SELECT * REPLACE ({", ".join(f"CASE WHEN {name} NOT IN {_NULL_MARKERS} THEN {name} END AS {name}" for name in TEXT_COLUMNS)})
FROM ({CLEANED_MASTER})
"""

KEYED_VISITS = f"SELECT * FROM ({CLEAN_VISITS}) WHERE user_id IS NOT NULL AND attraction_id IS NOT NULL"

KEYED_MASTER = f"SELECT * FROM ({RELOADED_MASTER}) WHERE user_id IS NOT NULL AND attraction_id IS NOT NULL"

REJECTED_VISITS = f"""
SELECT source_row, transaction_id, rating,
    CASE WHEN source_row > first_source_row THEN 'repeat'
        WHEN rating IS NULL OR regexp_full_match(rating, '{_SPACE}*') THEN 'rating_missing'
        WHEN NOT regexp_full_match(rating, '{_SPACE}*{_DECIMAL}{_SPACE}*') THEN 'rating_not_number'
        ELSE 'rating_out_of_range' END AS reason,
    first_source_row
FROM (SELECT *, min(source_row) OVER (PARTITION BY transaction_id) AS first_source_row FROM visits)
WHERE source_row NOT IN (SELECT source_row FROM ({CLEAN_VISITS}))
"""

CONFLICTING_TRANSACTIONS = f"""
SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (user_id, visit_year, visit_month, visit_mode, attraction_id, rating)) AS variants,
    min(source_row) AS first_source_row, bool_or(valid) AND NOT arg_min(valid, source_row) AS lost
FROM (SELECT *, coalesce({NUMERIC_RATING} BETWEEN 1 AND 5, false) AS valid FROM visits)
GROUP BY transaction_id
HAVING count(*) > 1
"""

STANDARDIZED_LOOKUPS = f"""
SELECT table_name, id, {standardize_text_sql("raw")} AS name, coalesce({standardize_text_sql("raw")} <> raw, false) AS changed
FROM (
    SELECT 'attractions' AS table_name, attraction_id AS id, attraction_name AS raw FROM attractions
    UNION ALL SELECT 'attraction_types', attraction_type_id, attraction_type FROM attraction_types
    UNION ALL SELECT 'cities', city_id, city_name FROM cities
    UNION ALL SELECT 'countries', country_id, country_name FROM countries
    UNION ALL SELECT 'regions', region_id, region_name FROM regions
    UNION ALL SELECT 'continents', continent_id, continent_name FROM continents
    UNION ALL SELECT 'visit_modes', visit_mode_id, visit_mode_name FROM visit_modes
)
"""

ATTRACTION_CATALOG = f"""
SELECT attraction_id,
    coalesce(nullif({standardize_text_sql("attraction_name")}, ''), 'Attraction ' || attraction_id) AS display_name,
    {standardize_text_sql("attraction_type")} AS attraction_type, {standardize_text_sql("city_name")} AS city_name,
    {standardize_text_sql("country_name")} AS country_name, {standardize_text_sql("region_name")} AS region_name,
    {standardize_text_sql("continent_name")} AS continent_name
FROM attractions
LEFT JOIN attraction_types USING (attraction_type_id)
LEFT JOIN cities ON city_id = attraction_city_id
LEFT JOIN countries USING (country_id)
LEFT JOIN regions USING (region_id)
LEFT JOIN continents USING (continent_id)
"""

CSV_COLUMN_TYPES = f"""
WITH header AS (SELECT unnest({list(schemas.CLEANED_MASTER)}) AS column_name, unnest(range(25)) AS position),
cells AS (
    SELECT unnest(range(25)) AS position, unnest(texts) AS cell, true AS written
    FROM (SELECT [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM ({RELOADED_MASTER}))
)
SELECT column_name, position::INTEGER AS position,
    CASE WHEN count(written) = count(*) FILTER (regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN count(cell) = count(*) FILTER (regexp_full_match(cell, '{_DECIMAL}')) THEN 'float'
        ELSE 'text' END AS inferred_type,
    count(written) - count(cell) AS missing
FROM header LEFT JOIN cells USING (position)
GROUP BY column_name, position
"""
