"""Skew-resistant joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. Here one side is
nearly always an aggregate, so hot keys are detected and salted explicitly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from reelmill.operators.sizing import (
    fits_broadcast,
    is_small,
    is_tiny,
    get_shuffle_partitions,
    estimate_task_count,
    will_be_broadcast,
)
from reelmill.settings import BROADCAST_KEYS, ROWS_PER_KEY, TILE_ROWS
from reelmill.sources.scratch import MaterializedStep, observe_metrics

# Limit on salt buckets per task. Smaller buckets already balance out across tasks without further splitting.
SALT_BUCKETS_PER_TASK = 16
# Expected number of sampled rows for a key at the hot key threshold. This determines the sampling fraction.
SAMPLES_PER_HOT_KEY = 50


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table with one or a few rows per key. `how` must be inner or any left join type.

    Rows with a hot key, including null, are spread across salt buckets, and the matching lookup rows are replicated
    to each bucket. All other keys join as usual. Hot keys are detected in `df`. If that is expensive to compute,
    pass `skew_from`: an upstream DataFrame in which every hot key of `df` is also hot.
    """
    keys = list(keys)
    skip_salting = (
        is_tiny(df)
        or (is_small(df) and fits_broadcast(lookup))
        or will_be_broadcast(lookup)
    )
    hot_keys = (
        None
        if skip_salting
        else _find_hot_keys(df if skew_from is None else skew_from, keys)
    )
    if hot_keys is None:
        return df.join(lookup, keys, how)

    def with_bucket_counts(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_key_hash", xxhash64(*keys))
        return hashed.join(broadcast(hot_keys), "_key_hash", "left").drop("_key_hash")

    # Align the key types, since equal values of different integer types would hash differently.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    salted = (
        with_bucket_counts(df)
        .withColumn("_shard", _assign_salt(df, "_shards"))
        .drop("_shards")
    )
    replicated = (
        with_bucket_counts(lookup)
        .withColumn("_shard", _explode_salts("_shards"))
        .drop("_shards")
    )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join. Both inputs are read twice.

    A hot key's Cartesian product is split into a grid of tiles that can run as separate tasks. Each left row is
    replicated across one grid row and each right row across one grid column, so every match is produced exactly once.
    """
    keys = list(keys)
    grids, num_partitions = _plan_tiles(left, right, keys)
    tile_keys = ["_line", "_column"] if grids.count else []
    if tile_keys:
        left = (
            salted_join(left, grids.rows, keys, "left")
            .withColumn("_line", _assign_salt(left, "_lines"))
            .withColumn("_column", _explode_salts("_columns"))
        )
        right = (
            salted_join(right, grids.rows, keys, "left")
            .withColumn("_column", _assign_salt(right, "_columns"))
            .withColumn("_line", _explode_salts("_lines"))
        )
    left, right = (
        side.drop("_lines", "_columns").repartition(num_partitions, *keys, *tile_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, *tile_keys]).drop(*tile_keys)


def generate_pairs_per_key(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each unordered pair of a key's distinct `column` values once, as `lesser` and `greater`.

    As in `tiled_join`, hot keys are tiled, but only the grid's upper triangle is needed. The input is read multiple times.
    """
    keys, tile_keys = list(keys), ["_line", "_column"]
    grids, num_partitions = _plan_tiles(df, df, keys)
    with_grid = salted_join(df, grids.rows, keys, "left").fillna({"_lines": 1})
    bucket = pmod(xxhash64(column), col("_lines"))
    last_bucket = col("_lines") - 1
    left = with_grid.select(
        *keys, column, bucket, explode(sequence(bucket, last_bucket))
    ).toDF(*keys, "_one", *tile_keys)
    right = with_grid.select(
        *keys, column, explode(sequence(lit(0), bucket)), bucket
    ).toDF(*keys, "_two", *tile_keys)
    left, right = (
        side.repartition(num_partitions, *keys, *tile_keys) for side in (left, right)
    )
    pairs = left.join(right.hint("merge"), [*keys, *tile_keys]).filter(
        "_line < _column OR _one < _two"
    )
    return pairs.selectExpr(
        *keys, "least(_one, _two) AS lesser", "greatest(_one, _two) AS greater"
    )


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` if a broadcast avoids the shuffle. Otherwise return `df` unchanged.

    Use this before an aggregation whose result is joined with `keys_df` anyway.
    """
    return (
        df.join(keys_df, keys_df.columns, "left_semi")
        if will_be_broadcast(keys_df)
        else df
    )


def find_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], narrow: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing`, using null-safe equality. `df` must have one row per key.

    A large `existing` table requires two passes over `df`. Set `narrow` to materialize narrow rows instead of recomputing them.
    """
    row_count = None
    if narrow and _should_prefilter(existing):
        batch = MaterializedStep(df)
        df, row_count = batch.rows, batch.count
    return df.join(
        _get_relevant_known_keys(df, existing, keys, row_count).distinct(),
        _null_safe_join_condition(keys),
        "left_anti",
    )


def find_new_keys(keys_df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `keys_df` that are not in `existing`. With only key columns, one aggregation is enough."""
    keys = keys_df.columns
    combined = keys_df.selectExpr("*", "true AS _new").union(
        _get_relevant_known_keys(keys_df, existing, keys).selectExpr("*", "false")
    )
    return (
        combined.groupBy(*keys)
        .agg(expr("bool_and(_new) AS _new"))
        .filter("_new")
        .drop("_new")
    )


def _get_relevant_known_keys(
    df: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Return the keys of `existing` that may match `df`.

    If the key hashes of `df` are few enough to broadcast, a large table is filtered by them without a shuffle.
    Pass `key_count` if `df` is already materialized with one row per key.
    """
    existing = existing.select(
        *(
            col(key).try_cast(df.schema[key].dataType).alias(f"_known_{key}")
            for key in keys
        )
    )
    if not _should_prefilter(existing):
        return existing
    hashes = df.select(xxhash64(*keys).alias("_key_hash"))
    if key_count is None:
        distinct_hashes = MaterializedStep(hashes.distinct())
        hashes = distinct_hashes.rows
        key_count = distinct_hashes.count
    if key_count > BROADCAST_KEYS.of(df.sparkSession):
        return existing
    return existing.join(
        broadcast(hashes), xxhash64(*existing.columns) == col("_key_hash"), "left_semi"
    )


def _should_prefilter(existing: DataFrame) -> bool:
    return not (is_small(existing) or fits_broadcast(existing))


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{key} <=> _known_{key}" for key in keys))


def _plan_tiles(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[MaterializedStep, int]:
    """Return the grid dimensions of each key that needs multiple tiles, and the estimated task count for the join."""
    spark = left.sparkSession
    tile_rows = TILE_ROWS.of(left.sparkSession)
    combined = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts, observation = observe_metrics(
        combined.groupBy(*keys).agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        ),
        total=expr("sum(double(_left) * _right + _left + _right)"),
    )
    grid_exprs = (
        f"ceil(_left / {tile_rows}) AS _lines",
        f"ceil(_right / {tile_rows}) AS _columns",
    )
    grids = MaterializedStep(
        key_counts.selectExpr(*keys, *grid_exprs).filter("_lines + _columns > 2")
    )
    return grids, estimate_task_count(spark, observation.get["total"] or 0)


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hash and salt bucket count of each hot key, materialized so that both join sides see the same result.

    Bucket size grows with the row count, so there are fewer than SALT_BUCKETS_PER_TASK hot keys per task.
    """
    rows_per_key = ROWS_PER_KEY.of(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / rows_per_key)
    sample_counts = (
        df.select(xxhash64(*keys).alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    hot_keys = MaterializedStep(
        sample_counts.filter(col("count") > fraction * rows_per_key),
        total=F.sum("count"),
    )
    if not hot_keys.count:
        hot_keys.discard()
        return None
    min_bucket_size = hot_keys.measures["total"] / (
        SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    num_buckets = ceil(
        col("count") / max(fraction * rows_per_key, min_bucket_size)
    ).alias("_shards")
    return hot_keys.rows.select("_key_hash", num_buckets).filter("_shards > 1")


def _assign_salt(df: DataFrame, num_buckets_col: str) -> Column:
    # Unlike a random salt, a hash assigns a row to the same bucket when a task is retried. Including the
    # partition id spreads exact duplicates across buckets.
    salt = pmod(
        xxhash64(*map(_to_hashable, df.schema), spark_partition_id()),
        col(num_buckets_col),
    )
    return when(col(num_buckets_col) > 1, salt).otherwise(0)


def _to_hashable(field: StructField) -> Column:
    """Cast the column to string if it contains a map or variant at any depth, since Spark cannot hash those types."""
    column = col(field.name)
    return (
        column.cast("string")
        if re.search(r"\b(map<|variant\b)", field.dataType.simpleString())
        else column
    )


def _explode_salts(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), greatest(col(num_buckets_col), lit(1)) - 1))
