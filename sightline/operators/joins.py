"""Skew-aware joins between a large table and its lookup tables."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
)

from sightline.functions.columns import quote_column_name
from sightline.functions.hashing import SEED, bucket
from sightline.limits import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    can_broadcast,
    fits_within_limit,
)
from sightline.workspace import stage

log = logging.getLogger(__name__)

# Cap the hot key list to bound its broadcast size. If there are more hot keys, every unlisted key
# gets the same number of salts as the last listed key.
MAX_LISTED_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class JoinSpec:
    """One join in a snowflake schema, matching the left side's join ``key`` to a row of ``table``.

    ``lookup_key`` is the key's name in that table if it differs, and ``keep_lookup_key`` controls
    whether it appears in the result. With ``null_safe``, null keys match each other.
    """

    table: str
    key: str
    lookup_key: str | None = None
    keep_lookup_key: bool = False
    null_safe: bool = False


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    null_safe: bool = False,
    repeating: Iterable[Sequence[str]] = (),
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` so that no task receives all the rows of a hot key.

    A lookup within the broadcast limit is broadcast, so ``rows`` isn't shuffled. Otherwise hot keys,
    including null, are detected from a sample and salted: their rows are distributed across tasks
    by a hash of the first non-key column, which should identify the row.
    The sample only affects partitioning. Stage a derived lookup first so that its size is known.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. ``keys_like`` is a table with a key distribution
    similar to ``rows`` that is cheaper to sample. With ``null_safe``, null keys match each other.
    If a shuffle is needed, each column group in ``repeating`` is shuffled as one integer; see ``dictionary_encode``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    equality_op = "<=>" if null_safe else "="
    if can_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, equality_op)
    hot_keys, default_num_salts = _find_skewed_keys(
        rows if keys_like is None else keys_like, keys
    )
    rows, decode = dictionary_encode(
        rows, ([name for name in group if name not in keys] for group in repeating)
    )
    if hot_keys is None:
        return decode(_join(rows, lookup.hint("merge"), keys, how, equality_op))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _join(df, broadcast(hot_keys), keys, "left", "<=>")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = coalesce("_salts", lit(default_num_salts))
    row_id_col = next((name for name in rows.columns if name not in keys), keys[0])
    salted_rows = add_salt(rows, bucket(quote_column_name(row_id_col), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return decode(
        _join(
            salted_rows,
            replicated_lookup.hint("merge"),
            [*keys, "_salt"],
            how,
            equality_op,
        ).drop("_salt")
    )


def dictionary_encode(
    rows: DataFrame, column_groups: Iterable[Sequence[str]]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Replace each column group with an integer code, returning the encoded rows and a decode function.

    This reduces shuffle size for wide rows. Each dictionary is built from the group's distinct values in ``rows``;
    if it is too large to broadcast, the group is left unencoded. ``rows`` is read once more per group, so stage it.
    """
    encoded, dictionaries = rows, {}
    for index, group in enumerate(column_groups):
        if columns := [name for name in group if name in rows.columns]:
            code_col, distinct_values = (
                f"_combination_{index}",
                rows.select(*map(quote_column_name, columns)).distinct(),
            )
            dictionary = stage(
                distinct_values.withColumn(code_col, monotonically_increasing_id()),
                "combinations",
            )
            if can_broadcast(dictionary):
                dictionaries[code_col] = broadcast(dictionary)
                encoded = _join(
                    encoded, dictionaries[code_col], columns, "left", "<=>"
                ).drop(*columns)

    def decode(df: DataFrame) -> DataFrame:
        for code_col, dictionary in dictionaries.items():
            df = _join(df, dictionary, [code_col], "left").drop(code_col)
        return (
            df.selectExpr(
                *map(quote_column_name, dict.fromkeys([*rows.columns, *df.columns]))
            )
            if dictionaries
            else df
        )

    return encoded, decode


def snowflake_join(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    join_specs: Iterable[JoinSpec],
    keys_like: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Apply ``join_specs`` in order as left joins, returning the result and the names of skipped tables.

    Schema drift is tolerated: a column present on both sides becomes ``<name>_x`` and ``<name>_y``,
    and a join whose key is missing from the left side is skipped with a warning.
    """
    skipped = []
    for spec in join_specs:
        if spec.key not in rows.columns:
            log.warning(
                "Skipping the join to %s: there is no column %s.", spec.table, spec.key
            )
            skipped.append(spec.table)
            continue
        lookup, lookup_key = tables[spec.table], spec.lookup_key or spec.key
        added_columns = [
            name
            for name in lookup.columns
            if name != lookup_key or spec.keep_lookup_key
        ]
        collisions = set(added_columns) & set(rows.columns) - {spec.key}
        if collisions:
            rows = rows.withColumnsRenamed({name: f"{name}_x" for name in collisions})
        new_names = {
            name: f"{name}_y" if name in collisions or name == spec.key else name
            for name in added_columns
        }
        lookup = lookup.selectExpr(
            f"{quote_column_name(lookup_key)} AS {quote_column_name(spec.key)}",
            *(
                f"{quote_column_name(name)} AS {quote_column_name(new_name)}"
                for name, new_name in new_names.items()
            ),
        )
        sample_source = (
            keys_like
            if keys_like is not None and spec.key in keys_like.columns
            else None
        )
        rows = join_lookup(
            rows, lookup, spec.key, keys_like=sample_source, null_safe=spec.null_safe
        )
    return rows, skipped


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` appears in ``keys_df``, e.g. the history of selected users or attractions."""
    return join_lookup(
        rows, stage(keys_df.select(key).distinct(), "wanted_keys"), key, "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join within the size limit, or a sort-merge join otherwise. Use only for joins without skew."""
    return broadcast(df) if can_broadcast(df) else df.hint("merge")


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables have enough splits."""
    if not fits_within_limit(rows, BROADCAST_BYTES):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> tuple[DataFrame | None, int]:
    """Return the keys over the per-task row limit with their salt counts (or None), and the default salt count."""
    rows_per_salt = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    counts = rows.select(*keys).sample(fraction, SEED).groupBy(*keys).count()
    num_salts = ceil(col("count") / (fraction * rows_per_salt)).cast("int")
    hot_keys = counts.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")
    # Collect the list so that both sides of the join and any retried tasks use the same salt counts.
    top_keys = hot_keys.orderBy(desc("_salts")).limit(MAX_LISTED_KEYS).toArrow()
    if not top_keys.num_rows:
        return None, 1
    default_num_salts = (
        top_keys["_salts"][-1].as_py() if top_keys.num_rows == MAX_LISTED_KEYS else 1
    )
    return (
        rows.sparkSession.createDataFrame(top_keys, hot_keys.schema),
        default_num_salts,
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, equality_op: str = "="
) -> DataFrame:
    """Join on shared column names, preserving the left side's column order."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_column_name(key)} {equality_op} {quote_column_name(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
