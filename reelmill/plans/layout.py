"""Partition and sort warehouse rows for fast lookups by creation day and media type."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    spark_partition_id,
    trunc,
    xxhash64,
)

from reelmill.schemas import DATE, MOVIE, build_struct
from reelmill.sources.generations import latest_generation_path, replace_parquet
from reelmill.sources.readiness import require_dataset

PARTITIONED_MOVIE = build_struct(MOVIE, created_day=DATE, period=DATE)


def write_partitioned_movies(
    movies: DataFrame, path: str, partition_by_day: bool = False
) -> None:
    """Overwrite `path` with monthly or daily partitions, each sorted by creation day and media type.

    Lookups prune to one partition, then skip row groups using Parquet statistics. A hash salt is the last
    range-partitioning key, so a skewed day holding most of the catalogue is still written by many tasks.
    """
    day = col("created_at").cast("date")
    salted_df = movies.select(
        *MOVIE.names,
        day.alias("created_day"),
        (day if partition_by_day else trunc(day, "month")).alias("period"),
        xxhash64("id", "title", spark_partition_id()).alias("_spread"),
    )
    sort_columns = ("period", "created_day", "media_type")
    clustered_df = (
        salted_df.repartitionByRange(*sort_columns, "_spread")
        .drop("_spread")
        .sortWithinPartitions(*sort_columns)
    )
    replace_parquet(clustered_df, path, partition_by="period")


def read_partitioned_movies(spark: SparkSession, path: str) -> DataFrame:
    path = latest_generation_path(spark, path)
    require_dataset(spark, path, "the laid-out warehouse")
    return spark.read.schema(PARTITIONED_MOVIE).parquet(path)


def movies_created_on(
    spark: SparkSession, path: str, day: datetime.date, media_type: str
) -> DataFrame:
    """Return the movies for a creation day and media type. Supports both daily and monthly partitions."""
    partition_filter = col("period").isin(day, day.replace(day=1))
    row_filter = (col("created_day") == day) & (col("media_type") == media_type)
    return (
        read_partitioned_movies(spark, path)
        .filter(partition_filter & row_filter)
        .select(*MOVIE.names)
    )


def summarize_layout(partitioned_df: DataFrame) -> DataFrame:
    """Return row counts and id statistics per creation day and media type, treating an empty media type as null."""
    return partitioned_df.groupBy(
        "created_day", nullif("media_type", lit("")).alias("media_type")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("least_id"),
        F.max("id").alias("greatest_id"),
    )
