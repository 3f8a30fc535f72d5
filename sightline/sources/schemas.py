"""Schemas of the input tables and the two master tables."""

from collections.abc import Mapping

from sightline.functions.columns import quote_column_name

_LOOKUP_UPLOADS = {
    "file_name": "string",
    "table_name": "string",
    "uploaded_at": "timestamp",
    "content": "binary",
}

INPUT_SCHEMAS = {
    "visits": {
        "source_row": "bigint",
        "transaction_id": "bigint",
        "user_id": "bigint",
        "visit_year": "int",
        "visit_month": "int",
        "visit_mode": "bigint",
        "attraction_id": "bigint",
        "rating": "string",
        "loaded_at": "timestamp",
    },
    "travelers": {
        "user_id": "bigint",
        "city_id": "bigint",
        "segment": "string",
        "budget": "double",
    },
    "attractions": {
        "attraction_id": "bigint",
        "attraction_city_id": "bigint",
        "attraction_type_id": "bigint",
        "attraction_name": "string",
    },
    "attraction_types": {"attraction_type_id": "bigint", "attraction_type": "string"},
    "cities": {"city_id": "bigint", "city_name": "string", "country_id": "bigint"},
    "countries": {
        "country_id": "bigint",
        "country_name": "string",
        "region_id": "bigint",
    },
    "regions": {
        "region_id": "bigint",
        "region_name": "string",
        "continent_id": "bigint",
    },
    "continents": {"continent_id": "bigint", "continent_name": "string"},
    "visit_modes": {"visit_mode_id": "bigint", "visit_mode_name": "string"},
    "rec_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "top_n": "int",
        "alpha": "double",
        "requested_at": "timestamp",
    },
    "visit_workbooks": {
        "file_name": "string",
        "uploaded_at": "timestamp",
        "content": "binary",
    },
    "lookup_workbooks": _LOOKUP_UPLOADS,
    "traveler_workbooks": _LOOKUP_UPLOADS,
}

# Arrival timestamps are only needed by jobs that split the log into batches.
OPTIONAL_COLUMNS = ("loaded_at", "requested_at")

# NAMED_LOOKUPS lists the lookup tables whose text is standardised; LOOKUPS lists all lookup tables for visits.
NAMED_LOOKUPS = (
    "attractions",
    "attraction_types",
    "cities",
    "countries",
    "regions",
    "continents",
    "visit_modes",
)
LOOKUPS = ("travelers", *NAMED_LOOKUPS)

# The columns that record a user's rating of an attraction.
RATING_COLUMNS = ("transaction_id", "user_id", "attraction_id", "rating")

CLEANED_MASTER = {
    "source_row": "bigint",
    "transaction_id": "bigint",
    "user_id": "bigint",
    "visit_year": "int",
    "visit_month": "int",
    "visit_mode": "bigint",
    "attraction_id": "bigint",
    "rating": "double",
    "visit_date": "date",
    "city_id_x": "bigint",
    "segment": "string",
    "budget": "double",
    "attraction_city_id": "bigint",
    "attraction_type_id": "bigint",
    "attraction_name": "string",
    "attraction_type": "string",
    "city_id_y": "bigint",
    "city_name": "string",
    "country_id": "bigint",
    "country_name": "string",
    "region_id": "bigint",
    "region_name": "string",
    "continent_id": "bigint",
    "continent_name": "string",
    "visit_mode_name": "string",
}

# Ids that may be median-imputed are doubles; categorical columns are encoded as integers.
PROCESSED_MASTER = {
    **CLEANED_MASTER,
    "visit_mode": "int",
    "city_id_x": "double",
    "attraction_city_id": "double",
    "attraction_type_id": "double",
    "attraction_type": "int",
    "city_id_y": "double",
    "country_id": "double",
    "country_name": "int",
    "region_id": "double",
    "region_name": "int",
    "continent_id": "double",
    "continent_name": "int",
    "user_avg_rating": "double",
    "user_total_visits": "double",
    "user_active_years": "double",
    "user_unique_attractions": "double",
    "attraction_avg_rating": "double",
    "attraction_total_visits": "double",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quote_column_name(name)} {data_type}"
        for name, data_type in column_types.items()
    )


def column_to_header(column: str) -> str:
    """Return a column's spreadsheet and export header, e.g. 'UserId', 'CityId_x', or 'City' for ``city_name``."""
    if column in ("city_name", "country_name", "region_name", "continent_name"):
        column = column.removesuffix("_name")
    return "".join(
        f"_{word}" if word in ("x", "y") else word.capitalize()
        for word in column.split("_")
    )
