"""Incrementally maintain the master table and its aggregates from out-of-order batches of raw visits.

Deduplication keeps each transaction's lowest ``source_row``, even if it arrives last. That row is
stored as state for every transaction, even when it is invalid, and a batch updates a transaction only
if it has a lower ``source_row``. Aggregates are then updated with deltas: the new row is added and the
superseded row is retracted. Nothing is ever recomputed from the full history.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    nullif,
    when,
)

from sightline.functions.columns import quote_column_name
from sightline.limits import can_broadcast
from sightline.operators.cleaning import (
    VISIT_FIELDS,
    drop_missing_keys,
    deduplicate_transactions,
    require_year_and_month,
    with_visit_date,
)
from sightline.operators.joins import dictionary_encode
from sightline.operators.master import (
    REPEATED_COLUMN_GROUPS,
    Tables,
    describe,
    enrich_and_repartition,
)
from sightline.sources.store import BatchStore, StoredTable
from sightline.streaming.maintained import MaintainedResult
from sightline.workspace import scratch_scope, stage

DEDUP_STATE = StoredTable("deciding_rows", ("transaction_id",))
MASTER_TABLE = StoredTable(DEDUP_STATE.name, DEDUP_STATE.key, comes_in_ranges=True)
ATTRACTION_TOTALS = StoredTable("attraction_totals", ("attraction_id",))
MONTHLY_TOTALS = StoredTable("monthly_totals", ("attraction_id", "visit_date"))
USER_TOTALS = StoredTable("user_totals", ("user_id",))
USER_VALUE_COUNTS = StoredTable("user_values", ("user_id", "facet", "value"))

# Metadata column listing the columns that a refresh last changed in a stored master row.
_CHANGED_COLUMNS = "_changed_columns"
_LOOKUP_KEYS = ("user_id", "attraction_id", "visit_mode")


class StoredMaster(MaintainedResult):
    """The cleaned master table. Visits are enriched from ``lookups`` on arrival and re-enriched only by ``refresh``."""

    tables = (MASTER_TABLE,)

    def __init__(self, spark: SparkSession, folder: str, lookups: Tables):
        super().__init__(spark, folder)
        self._lookups = lookups

    def changes(self, batch: DataFrame) -> Mapping[StoredTable, DataFrame]:
        upserts = with_visit_date(
            _deduplicate_against_state(self.store, batch, inherited=[_CHANGED_COLUMNS])
        )
        return {
            MASTER_TABLE: enrich_and_repartition(
                upserts, self._lookups, _repartition_by_range, keys_like=batch
            )
        }

    def read(self) -> DataFrame:
        return (
            self.store.read(MASTER_TABLE)
            .filter(isnotnull("rating"))
            .drop(_CHANGED_COLUMNS)
        )

    def refresh(self) -> None:
        """Re-enrich the stored visits with the current lookups and rewrite the changed rows in a single commit.

        If the changed keys are too large to broadcast, the same commit compacts the table, since every
        reader would otherwise need a shuffle to filter out the old versions.
        """
        with scratch_scope(self.store.spark):
            compared = stage(self._described_anew(), "compared_visits")
            changed = compared.filter("_differs")
            is_broadcastable = can_broadcast(
                stage(changed.select("transaction_id", "stored._version"), "replaced")
            )
            encoded, decode = dictionary_encode(
                (changed if is_broadcastable else compared).drop("_differs"),
                REPEATED_COLUMN_GROUPS,
            )
            if is_broadcastable:
                self.store.commit(
                    f"refresh-{uuid.uuid4().hex}",
                    {MASTER_TABLE: decode(_repartition_by_range(encoded))},
                )
            else:
                self.store.rewrite(MASTER_TABLE, decode(_repartition_by_range(encoded)))

    def read_with_changes(self) -> DataFrame:
        """Return the master table with ``changed_columns``: the columns a refresh last changed in each visit, or null."""
        master = self.store.read(MASTER_TABLE).filter(isnotnull("rating"))
        return master.select(
            *map(quote_column_name, master.drop(_CHANGED_COLUMNS).columns),
            _last_changed_columns(master).alias("changed_columns"),
        )

    def _described_anew(self) -> DataFrame:
        """Re-enrich every stored row with the current lookups, flagging changed valid visits in ``_differs``."""
        stored = self.store.read(MASTER_TABLE, as_stored=True)
        stored = stored.withColumn(_CHANGED_COLUMNS, _last_changed_columns(stored))
        renames = {
            name: f"_before_{name}"
            for name in stored.columns
            if name not in _LOOKUP_KEYS
        }
        repeated_groups = [
            [renames[name] for name in group if name in renames]
            for group in REPEATED_COLUMN_GROUPS
        ]
        encoded, decode = dictionary_encode(
            stored.withColumnsRenamed(renames), repeated_groups
        )
        enriched = decode(describe(encoded, self._lookups, keys_like=stored))
        lookup_columns = [name for name in renames if name in enriched.columns]
        old_values = {
            name: col(quote_column_name(renames.get(name, name)))
            for name in stored.columns
        }
        diff_exprs = (
            when(~col(quote_column_name(name)).eqNullSafe(old_values[name]), name)
            for name in lookup_columns
        )
        changed_columns = nullif(concat_ws(",", *diff_exprs), lit(""))
        new_values = {name: col(quote_column_name(name)) for name in lookup_columns} | {
            _CHANGED_COLUMNS: coalesce(changed_columns, old_values[_CHANGED_COLUMNS]),
            "_differs": changed_columns.isNotNull() & old_values["rating"].isNotNull(),
        }
        return enriched.select(
            *(value.alias(name) for name, value in (old_values | new_values).items())
        )


class StoredAttractionFeatures(MaintainedResult):
    """Average rating and visit count per attraction."""

    tables = (DEDUP_STATE, ATTRACTION_TOTALS)

    def changes(self, batch: DataFrame) -> Mapping[StoredTable, DataFrame]:
        upserts, visit_deltas = _compute_visit_deltas(self.store, batch)
        deltas = (
            drop_missing_keys(visit_deltas)
            .groupBy("attraction_id")
            .agg(*_rating_aggregates())
        )
        return {
            DEDUP_STATE: upserts,
            ATTRACTION_TOTALS: _apply_deltas(self.store, ATTRACTION_TOTALS, deltas),
        }

    def read(self) -> DataFrame:
        return _read_rating_stats(self.store, ATTRACTION_TOTALS).selectExpr(
            "attraction_id",
            "avg_rating AS attraction_avg_rating",
            "visits AS attraction_total_visits",
        )


class StoredMonthlyRatings(MaintainedResult):
    """Visit count and average rating per attraction and visit month, with no cutoff for late-arriving data."""

    tables = (DEDUP_STATE, MONTHLY_TOTALS)

    def changes(self, batch: DataFrame) -> Mapping[StoredTable, DataFrame]:
        upserts, visit_deltas = _compute_visit_deltas(self.store, batch)
        key_columns = list(MONTHLY_TOTALS.key)
        deltas = (
            with_visit_date(visit_deltas)
            .na.drop(subset=key_columns)
            .groupBy(*key_columns)
            .agg(*_rating_aggregates())
        )
        return {
            DEDUP_STATE: upserts,
            MONTHLY_TOTALS: _apply_deltas(self.store, MONTHLY_TOTALS, deltas),
        }

    def read(self) -> DataFrame:
        return _read_rating_stats(self.store, MONTHLY_TOTALS).select(
            *MONTHLY_TOTALS.key, "visits", "avg_rating"
        )


class StoredUserFeatures(MaintainedResult):
    """Average rating, visit count, active years and distinct attractions per user.

    Distinct counts stay exact under retractions because visit counts are stored per (user, year) and
    per (user, attraction). A distinct count changes only when one of those rises from or drops to zero.
    """

    tables = (DEDUP_STATE, USER_VALUE_COUNTS, USER_TOTALS)

    def changes(self, batch: DataFrame) -> Mapping[StoredTable, DataFrame]:
        upserts, visit_deltas = _compute_visit_deltas(self.store, batch)
        facets = drop_missing_keys(visit_deltas).selectExpr(
            "*",
            "stack(2, 'year', bigint(visit_year), 'attraction', attraction_id) AS (facet, value)",
        )
        value_counts = stage(
            _apply_deltas(
                self.store,
                USER_VALUE_COUNTS,
                facets.groupBy(*USER_VALUE_COUNTS.key).agg(*_rating_aggregates()),
            ),
            "user_values",
        )
        value_deltas = value_counts.selectExpr(
            "user_id",
            "facet",
            "visits - coalesce(stored.visits, 0) AS visits",
            "rating_sum - coalesce(stored.rating_sum, 0) AS rating_sum",
            "int(visits > 0) - int(coalesce(stored.visits, 0) > 0) AS distinct_values",
        )
        deltas = value_deltas.groupBy("user_id").agg(
            expr("sum(visits) FILTER (WHERE facet = 'year') AS visits"),
            expr("sum(rating_sum) FILTER (WHERE facet = 'year') AS rating_sum"),
            expr(
                "sum(distinct_values) FILTER (WHERE facet = 'year') AS user_active_years"
            ),
            expr(
                "sum(distinct_values) FILTER (WHERE facet = 'attraction') AS user_unique_attractions"
            ),
        )
        totals = _apply_deltas(self.store, USER_TOTALS, deltas)
        return {
            DEDUP_STATE: upserts,
            USER_VALUE_COUNTS: value_counts,
            USER_TOTALS: totals,
        }

    def read(self) -> DataFrame:
        return _read_rating_stats(self.store, USER_TOTALS).selectExpr(
            "user_id",
            "avg_rating AS user_avg_rating",
            "visits AS user_total_visits",
            "user_active_years",
            "user_unique_attractions",
        )


def _repartition_by_range(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(MASTER_TABLE.range_column)


def _last_changed_columns(stored: DataFrame) -> Column:
    return (
        col(_CHANGED_COLUMNS)
        if _CHANGED_COLUMNS in stored.columns
        else lit(None).cast("string")
    )


def _deduplicate_against_state(
    store: BatchStore, batch: DataFrame, inherited: Sequence[str] = ()
) -> DataFrame:
    """Return the batch rows to upsert into the dedup state, each with the ``stored`` row it supersedes, if any.

    The string columns in ``inherited`` are copied from the superseded row.
    """
    deduplicated = deduplicate_transactions(batch).withColumns(
        {name: lit(None).cast("string") for name in inherited}
    )
    joined = store.with_stored(DEDUP_STATE, deduplicated).withColumns(
        {name: col("stored")[name] for name in inherited}
    )
    return require_year_and_month(
        joined.filter("stored IS NULL OR source_row < stored.source_row")
    )


def _compute_visit_deltas(
    store: BatchStore, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the dedup state upserts and the visits they add (``sign`` 1) and retract (``sign`` -1)."""
    upserts = stage(
        _deduplicate_against_state(
            store, batch.select("source_row", "transaction_id", *VISIT_FIELDS)
        ),
        "deciding",
    )
    additions = upserts.selectExpr(*VISIT_FIELDS, "1 AS sign")
    retractions = upserts.selectExpr(
        *(f"stored.{name}" for name in VISIT_FIELDS), "-1 AS sign"
    )
    return upserts, additions.union(retractions).filter(isnotnull("rating"))


def _rating_aggregates() -> list[Column]:
    return [expr("sum(sign) AS visits"), expr("sum(sign * rating) AS rating_sum")]


def _apply_deltas(
    store: BatchStore, table: StoredTable, deltas: DataFrame
) -> DataFrame:
    """Add the deltas to the table's stored sums and return the affected rows."""
    sum_columns = [name for name in deltas.columns if name not in table.key]
    return store.with_stored(table, deltas).withColumns(
        {name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in sum_columns}
    )


def _read_rating_stats(store: BatchStore, table: StoredTable) -> DataFrame:
    return (
        store.read(table)
        .filter("visits > 0")
        .withColumn("avg_rating", expr("rating_sum / visits"))
    )
