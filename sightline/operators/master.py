"""Build the master table by enriching visits with traveler, attraction, geography and visit mode data."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sightline.functions.columns import (
    floating_columns,
    quote_column_name,
    text_columns,
)
from sightline.functions.numbers import finite_or_null
from sightline.functions.text import display_name, normalize_text
from sightline.limits import can_broadcast
from sightline.operators.cleaning import clean
from sightline.operators.joins import JoinSpec, snowflake_join
from sightline.sources.schemas import NAMED_LOOKUPS

Tables = Mapping[str, DataFrame]

TRAVELER = JoinSpec("travelers", "user_id")
ATTRACTION = JoinSpec("attractions", "attraction_id")
ATTRACTION_TYPE = JoinSpec("attraction_types", "attraction_type_id")
CITY = JoinSpec(
    "cities", "attraction_city_id", lookup_key="city_id", keep_lookup_key=True
)
COUNTRY = JoinSpec("countries", "country_id")
REGION = JoinSpec("regions", "region_id")
CONTINENT = JoinSpec("continents", "continent_id")
VISIT_MODE = JoinSpec("visit_modes", "visit_mode", lookup_key="visit_mode_id")

CATALOG_LINKS = (ATTRACTION_TYPE, CITY, COUNTRY, REGION, CONTINENT)
MASTER_LINKS = (TRAVELER, ATTRACTION, *CATALOG_LINKS, VISIT_MODE)

# Master column groups with low cardinality relative to the number of visits.
ATTRACTION_COLUMNS = (
    *(
        "attraction_id",
        "attraction_city_id",
        "attraction_type_id",
        "attraction_name",
        "attraction_type",
        "city_id_y",
    ),
    *(
        "city_name",
        "country_id",
        "country_name",
        "region_id",
        "region_name",
        "continent_id",
        "continent_name",
    ),
)
VISIT_CONTEXT_COLUMNS = (
    "visit_year",
    "visit_month",
    "visit_date",
    "visit_mode",
    "visit_mode_name",
    "segment",
)
REPEATED_COLUMN_GROUPS = (ATTRACTION_COLUMNS, VISIT_CONTEXT_COLUMNS)


def standardize_text(df: DataFrame) -> DataFrame:
    """Trim and lowercase every text column."""
    return df.withColumns(
        {
            name: normalize_text(col(quote_column_name(name)))
            for name in text_columns(df)
        }
    )


def prepare_lookups(tables: Tables) -> dict[str, DataFrame]:
    """Prepare lookups for the master table by standardising names and replacing NaN and infinities with null.

    Traveler text columns are left as entered.
    """
    prepared = {}
    for name, table in tables.items():
        if float_columns := floating_columns(table):
            table = table.withColumns(
                {
                    column: finite_or_null(col(quote_column_name(column)))
                    for column in float_columns
                }
            )
        prepared[name] = standardize_text(table) if name in NAMED_LOOKUPS else table
    return prepared


def describe(
    visits: DataFrame, tables: Tables, keys_like: DataFrame | None = None
) -> DataFrame:
    """Enrich visits with whichever of the eight lookups are in ``tables``. Geography refers to the attraction.

    All visits are kept: a null or unmatched key yields nulls in the dependent columns. The traveler's
    city is returned as ``city_id_x`` and the attraction's as ``city_id_y``.
    """
    join_specs = [spec for spec in MASTER_LINKS if spec.table in tables]
    enriched, _ = snowflake_join(visits, prepare_lookups(tables), join_specs, keys_like)
    return enriched


def enrich_and_repartition(
    visits: DataFrame,
    tables: Tables,
    repartition: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Enrich visits as in ``describe`` and partition them with ``repartition``.

    Repartitioning happens after the last shuffle join, before the remaining lookups widen the rows.
    """
    join_specs = [spec for spec in MASTER_LINKS if spec.table in tables]
    lookups = prepare_lookups(tables)
    split_index = max(
        (
            index
            for index, spec in enumerate(join_specs, 1)
            if not can_broadcast(lookups[spec.table])
        ),
        default=0,
    )
    partially_enriched, _ = snowflake_join(
        visits, lookups, join_specs[:split_index], keys_like
    )
    enriched, _ = snowflake_join(
        repartition(partially_enriched), lookups, join_specs[split_index:], keys_like
    )
    return enriched


def build_master(tables: Tables) -> DataFrame:
    """Build one cleaned, fully enriched row per visit from the raw log and its lookups."""
    return describe(clean(tables["visits"]), tables, keys_like=tables["visits"])


def build_catalog(tables: Tables) -> DataFrame:
    """Build one row per attraction with its type, geography and a non-empty display name."""
    lookups = prepare_lookups(tables)
    denormalized, _ = snowflake_join(lookups["attractions"], lookups, CATALOG_LINKS)
    return denormalized.select(
        "attraction_id",
        display_name(col("attraction_name"), col("attraction_id")).alias(
            "display_name"
        ),
        "attraction_type",
        "city_name",
        "country_name",
        "region_name",
        "continent_name",
    )


def get_attraction_names(attractions: DataFrame) -> DataFrame:
    """Return each attraction's name, standardised as in the master table."""
    return standardize_text(attractions.select("attraction_id", "attraction_name"))


def standardize_lookup_names(tables: Tables) -> DataFrame:
    """Return every lookup row's standardised name and whether it differs from the raw name."""

    def select_names(table_name: str, table: DataFrame) -> DataFrame:
        return table.select(
            lit(table_name), table.columns[0], text_columns(table)[0]
        ).toDF("table_name", "id", "raw")

    raw_names = reduce(
        DataFrame.unionByName, (select_names(*item) for item in tables.items())
    )
    return raw_names.withColumn("name", normalize_text(col("raw"))).selectExpr(
        "table_name", "id", "name", "NOT (name <=> raw) AS changed"
    )
