"""Skew-resistant row numbering, ranking and lag that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import is_small, get_shuffle_partitions
from reelmill.settings import ROWS_PER_KEY, TILE_ROWS
from reelmill.sources.scratch import MaterializedStep, materialize

Order = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows per key, ranked from 1.

    For k up to 1,000 Spark also applies the limit before the shuffle, so each task sends at most k rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def assign_increasing_ids(
    df: DataFrame, order_by: Order, output_col: str, after: int
) -> DataFrame:
    """Assign unique ids greater than `after`, increasing in sort order. Allowing gaps saves a pass over the data."""
    return df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id() + (after + 1)
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 0 using a range-partitioned sort and per-partition offsets."""
    sorted_step = MaterializedStep(
        assign_increasing_ids(df, order_by, output_col, after=-1),
        last=F.max(output_col),
    )
    if sorted_step.count == 0 or sorted_step.measures["last"] == sorted_step.count - 1:
        return sorted_step.rows
    with_partition = sorted_step.rows.withColumn(
        "_partition", shiftright(output_col, _ROW_OFFSET_BITS)
    )
    # One row per partition, so both the window and the broadcast are bounded.
    preceding_count = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offset = preceding_count - shiftleft("_partition", _ROW_OFFSET_BITS)
    offsets = materialize(
        with_partition.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_shift"))
    )
    with_offset = with_partition.join(broadcast(offsets), "_partition")
    return with_offset.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_partition", "_shift"
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Assign row numbers from 1 within each non-null key, for groups of any size."""
    if is_small(df):
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long"),
        )
    numbered = number_rows(df, [*keys, *order_by], output_col)
    offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return (
        salted_join(numbered, offsets, keys)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Order, input_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the previous row's `input_col` within each key, or null for the key's first row.

    Sorted rows are split into equal-sized blocks, each of which also gets a copy of the preceding row.
    """
    if is_small(df):
        return df.withColumn(
            output_col,
            lag(input_col).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    block_size = TILE_ROWS.of(df.sparkSession)
    row_block = expr(f"_number div {block_size}")
    next_row_block = expr(f"(_number + 1) div {block_size}")
    window = Window.partitionBy("_block").orderBy("_number")
    key = struct(*keys)
    return (
        number_rows(df, [*keys, *order_by], "_number")
        .withColumn("_block", explode(sequence(row_block, next_row_block)))
        .withColumn(
            output_col, when(lag(key).over(window) == key, lag(input_col).over(window))
        )
        .filter(col("_block") == row_block)
        .drop("_number", "_block")
    )


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` from 1 to `end` inclusive, splitting large ranges across tasks."""
    spark = df.sparkSession
    chunk_size = ROWS_PER_KEY.of(spark)
    chunks = (
        df.withColumn("_last", end.cast("long"))
        .filter(col("_last") > 0)
        .withColumn("_first", explode(sequence(lit(1), col("_last"), lit(chunk_size))))
        .repartition(get_shuffle_partitions(spark), *df.columns, "_first")
    )
    chunk_range = sequence(
        "_first", least(col("_first") + (chunk_size - 1), col("_last"))
    )
    return chunks.withColumn(output_col, explode(chunk_range)).drop("_first", "_last")
