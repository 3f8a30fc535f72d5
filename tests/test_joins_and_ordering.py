"""Test skew-safe joins, snowflake join key checks, row numbering and quantiles on direct and partitioned code paths."""

import logging
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from sightline.limits import BROADCAST_BYTES, fits_within_limit
from sightline.operators import joins
from sightline.operators.joins import JoinSpec, join_lookup, snowflake_join
from sightline.operators.ordering import first_per_key, with_row_number
from sightline.operators.quantiles import QUARTILES, exact_quantiles, value_counts
from sightline.workspace import stage
from tests.helpers import (
    assert_same_table,
    physical_plan,
    to_sorted_tuples,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a fact table and its lookup. A third of the fact rows have key 7, and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(3000).selectExpr("id", key_expr), spark.range(400).selectExpr(
        "id AS key", "id * 2 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(skewed, both_paths, how):
    fact_df, lookup_df = skewed
    joined_df = join_lookup(fact_df, lookup_df, "key", how)
    assert joined_df.columns[:2] == fact_df.columns
    assert_same_table(
        joined_df, fact_df.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed):
    plan = physical_plan(join_lookup(*skewed, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, skewed):
    lookup_df = stage(
        spark.range(2000).selectExpr("id AS key", "array_repeat(0.5D, 100) AS factors"),
        "lookup",
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: 500_000}):
        assert fits_within_limit(lookup_df, BROADCAST_BYTES)
        assert "Broadcast" not in physical_plan(
            join_lookup(skewed[0], lookup_df, "key")
        )


def test_null_keys_match_only_in_null_safe_join(spark, skewed, both_paths):
    lookup_df = spark.createDataFrame([(None, 1)], "key long, value int")
    assert join_lookup(skewed[0], stage(lookup_df, "lookup"), "key", "inner").isEmpty()
    assert (
        join_lookup(
            skewed[0], stage(lookup_df, "lookup"), "key", "inner", null_safe=True
        ).count()
        == 1000
    )


def test_hot_and_null_keys_are_spread_across_partitions(skewed, small_limits):
    key_partition_counts = Counter(
        to_sorted_tuples(
            join_lookup(*skewed, "key").select("key", spark_partition_id())
        )
    )
    assert max(key_partition_counts.values()) < 600


def test_hot_keys_beyond_max_listed_keys_are_salted(skewed, small_limits, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 1)
    joined_df = join_lookup(*skewed, "key")
    assert (
        max(
            Counter(
                to_sorted_tuples(joined_df.select("key", spark_partition_id()))
            ).values()
        )
        < 600
    )
    assert_same_table(
        joined_df, skewed[0].join(skewed[1], "key", "left").select(joined_df.columns)
    )


def test_snowflake_join_suffixes_duplicate_columns_and_skips_missing_join_keys(
    spark, caplog
):
    visits_df = spark.createDataFrame(
        [(1, 10, 5), (2, None, 6)], "id int, user_id int, town int"
    )
    tables = {
        "users": spark.createDataFrame(
            [(10, 1), (None, 9)], "user_id int, country_id int"
        ),
        "cities": spark.createDataFrame(
            [(5, 2), (5, 3)], "city_id int, country_id int"
        ),
        "countries": spark.createDataFrame([(1, "a")], "country_id int, name string"),
    }
    join_specs = [
        JoinSpec("users", "user_id"),
        JoinSpec("cities", "town", "city_id", True),
        JoinSpec("countries", "country_id"),
    ]
    with caplog.at_level(logging.WARNING):
        joined_df, skipped_tables = snowflake_join(visits_df, tables, join_specs)
    assert joined_df.columns == [
        "id",
        "user_id",
        "town",
        "country_id_x",
        "city_id",
        "country_id_y",
    ]
    assert to_sorted_tuples(joined_df) == [
        (1, 10, 5, 1, 5, 2),
        (1, 10, 5, 1, 5, 3),
        (2, None, 6, None, None, None),
    ]
    assert skipped_tables == ["countries"] and "countries" in caplog.text


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_first_per_key_preserves_nulls(spark, value_type):
    df = spark.createDataFrame(
        [(1, 2, 5), (1, 1, None), (2, 3, 7)], "key int, place int, value int"
    )
    deduplicated_df = first_per_key(
        df.withColumn("value", col("value").cast(value_type)), "key", ["place"]
    )
    assert to_sorted_tuples(
        deduplicated_df.withColumn("value", col("value").cast("int"))
    ) == [(1, 1, None), (2, 3, 7)]


def test_row_numbers_are_contiguous_within_groups(spark, both_paths):
    df = stage(
        spark.range(2000).selectExpr(
            "if(id % 10 < 7, 0, id % 10) AS part", "xxhash64(id) AS key"
        ),
        "rows",
    )
    numbered_rows = to_sorted_tuples(
        with_row_number(df, "number", [desc("key")], ["part"])
    )
    for part, size in Counter(row[0] for row in numbered_rows).items():
        assert [
            row_number for group, _, row_number in numbered_rows if group == part
        ] == list(reversed(range(size)))


def test_row_numbering_avoids_single_partition_for_large_table(spark, small_limits):
    assert "SinglePartition" not in physical_plan(
        with_row_number(stage(spark.range(500), "rows"), "number", ["id"])
    )


def test_quantiles_match_numpy(spark, both_paths):
    rng = random.Random(1)
    groups = {
        0: [4.2],
        1: [1.0, 2.0, 3.0, 4.0],
        2: [rng.choice([3.0, rng.random()]) for _ in range(501)],
    }
    rows_with_nulls = [
        (key, x) for key, values in groups.items() for x in [*values, None]
    ]
    df = spark.createDataFrame(rows_with_nulls, "g int, x double")
    actual = to_sorted_tuples(
        exact_quantiles(value_counts(df, "x", ["g"]), QUARTILES, ["g"])
    )
    assert actual[1] == (1, 1.75, 2.5, 3.25)
    assert actual == [
        pytest.approx((key, *np.quantile(values, [0.25, 0.5, 0.75])))
        for key, values in groups.items()
    ]


def test_low_cardinality_columns_are_dictionary_encoded_for_shuffle(spark, skewed):
    fact_df, lookup_df = skewed
    fact_df = stage(
        fact_df.selectExpr(
            "*", "nullif(string(id % 3), '0') AS name", "id % 2 AS kind", "-id AS own"
        ),
        "rows",
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: 3000}):
        joined_df = join_lookup(
            fact_df,
            lookup_df,
            "key",
            repeating=[["key", "name", "kind", "absent"], ["own"]],
        )
    post_join_plan, pre_join_plan = physical_plan(joined_df).split("SortMergeJoin")
    shuffle_projection = next(
        line for line in pre_join_plan.splitlines() if "Project" in line
    )
    assert (
        "own#" in shuffle_projection
        and "name#" not in shuffle_projection
        and "name#" in post_join_plan
    )
    assert_same_table(
        joined_df,
        fact_df.join(lookup_df, "key", "left").select(*fact_df.columns, "value"),
    )
