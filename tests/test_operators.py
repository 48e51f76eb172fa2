"""Tests that skew-aware operators match their built-in equivalents and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lag, row_number, spark_partition_id

from reelmill.operators.columns import conform_to_schema, update_where
from reelmill.operators.dedup import first_per_key, last_per_key, nulls_last
from reelmill.operators.joins import (
    salted_join,
    tiled_join,
    find_new_rows,
    find_new_keys,
)
from reelmill.operators.ranking import explode_range, number_rows, rank_within, with_lag
from reelmill.schemas import DOUBLE, LONG, build_struct
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_sorted_rows, collect_column_values

KEY_VALUE_SCHEMA = build_struct(key=LONG, value=LONG)


def create_key_value_df(spark, *rows):
    return create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 150 rows for key 0, 30 with a null key, and two for each other key."""
    keys = [0] * 150 + [None] * 30 + list(range(1, 11)) * 2
    return create_key_value_df(spark, *((key, value) for value, key in enumerate(keys)))


def get_max_partition_fraction(df) -> float:
    partition_sizes = collect_column_values(
        df.groupBy(spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(spark, skewed, at_scale, how):
    lookup_df = create_key_value_df(
        spark, (0, -1), (0, -2), (3, -3), (None, -4), (99, -5)
    ).toDF("key", "found")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how),
        collect_sorted_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_reduces_partition_skew(spark, skewed, at_scale):
    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_fraction(skewed.join(counts_df, "key")) > 0.85
    assert get_max_partition_fraction(salted_join(skewed, counts_df, ["key"])) < 0.6


def test_salted_join_reduces_skew_when_rows_differ_only_in_maps_and_variants(
    skewed, at_scale
):
    nested_df = skewed.selectExpr(
        "key", "struct(map('a', value)) AS tags", "parse_json(string(value)) AS raw"
    )
    joined_df = salted_join(nested_df, skewed.groupBy("key").count(), ["key"])
    assert joined_df.count() == 170 and get_max_partition_fraction(joined_df) < 0.6


def test_tiled_join_matches_builtin_join_and_reduces_skew(skewed, at_scale):
    right_df = skewed.filter(col("value") % 5 == 0).toDF("key", "other")
    joined_df = tiled_join(skewed, right_df, ["key"])
    assert_same_rows(joined_df, collect_sorted_rows(skewed.join(right_df, "key")))
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("broadcast_limit", [-1, 200, 10**9])
def test_find_new_rows_and_keys_use_null_safe_equality(
    spark, skewed, at_scale, broadcast_limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    batch_df = create_key_value_df(spark, (0, 1), (None, 2), (50, 3))
    assert collect_column_values(find_new_rows(batch_df, skewed, ["key"]), "key") == [
        50
    ]
    assert collect_column_values(
        find_new_rows(batch_df, skewed.dropna(), ["key"]), "key"
    ) == [50, None]
    assert collect_column_values(
        find_new_keys(batch_df.union(batch_df).select("key"), skewed), "key"
    ) == [50]


def test_deduplication_respects_sort_order(spark):
    df = create_key_value_df(spark, (1, 5), (1, None), (1, 3), (None, 2), (None, 1))
    assert_same_rows(first_per_key(df, ["key"], ["value"]), [(1, None), (None, 1)])
    assert_same_rows(
        first_per_key(df, ["key"], nulls_last("value")), [(1, 3), (None, 1)]
    )
    assert_same_rows(last_per_key(df, ["key"], ["value"]), [(1, 5), (None, 2)])


def test_row_numbers_are_contiguous_across_partitions(skewed, at_scale):
    numbered_df = number_rows(skewed, [desc("value")], "number").select(
        "value", "number"
    )
    assert_same_rows(numbered_df, [(value, 199 - value) for value in range(200)])


def test_rank_and_lag_match_window_functions(skewed, at_scale):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("value")
    ranked_df = df.withColumn("rank", row_number().over(window))
    assert_same_rows(
        rank_within(df, ["key"], ["value"], "rank"), collect_sorted_rows(ranked_df)
    )
    lagged_df = df.withColumn("previous", lag("value").over(window))
    assert_same_rows(
        with_lag(df, ["key"], ["value"], "value", "previous"),
        collect_sorted_rows(lagged_df),
    )


def test_explode_range_handles_long_short_and_empty_ranges(spark, at_scale):
    exploded_df = explode_range(
        create_key_value_df(spark, (1, 20), (2, 1), (3, 0), (4, None)),
        col("value"),
        "number",
    )
    assert_same_rows(
        exploded_df.select("key", "number"),
        [*((1, number) for number in range(1, 21)), (2, 1)],
    )


def test_conform_to_schema_reorders_casts_and_reports_missing_columns(spark):
    assert_same_rows(
        conform_to_schema(
            create_key_value_df(spark, (1, 2)), build_struct(value=DOUBLE, key=LONG)
        ),
        [(2.0, 1)],
    )
    with pytest.raises(ValueError, match="missing columns: other"):
        conform_to_schema(create_key_value_df(spark, (1, 2)), build_struct(other=LONG))


def test_update_where_evaluates_assignments_against_original_row(spark):
    assignments = {"key": col("value"), "value": col("key")}
    updated_df = update_where(
        create_key_value_df(spark, (1, 2), (3, 4), (None, 5)),
        col("key") == 1,
        assignments,
    )
    assert_same_rows(updated_df, [(2, 1), (3, 4), (None, 5)])
