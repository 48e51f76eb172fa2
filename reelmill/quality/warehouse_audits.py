"""Profiling and validation of the warehouse table after a load."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from reelmill.operators.joins import salted_join
from reelmill.parallel import run_concurrently
from reelmill.schemas import MOVIE, TEXT, build_struct
from reelmill.sources.scratch import MaterializedStep
from reelmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

INVALID_MOVIE = build_struct(MOVIE, faults=TEXT)

# Longer values are counted by their SHA-256 digest, which is 32 bytes and so cannot collide with an unhashed value.
_MAX_UNHASHED_BYTES = 31


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and empty counts, exact distinct count (except for arrays) and maximum length.

    All columns are unpivoted in one scan and counted per value, so no task holds all of a column's distinct values.
    """
    unpivoted = df.select(
        inline(array(*(_build_profile_struct(field) for field in df.schema)))
    )
    value_counts = unpivoted.groupBy("column_name", "value", "length").count()
    # Add zero-count placeholder rows so every column appears in the profile even when the table is empty.
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    value_counts = value_counts.unionByName(
        column_names.withColumn("count", lit(0)), allowMissingColumns=True
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(isnull("value") & isnull("length")).alias("null_count"),
        count_rows_where(col("length") == 0).alias("empty_count"),
        when(~col("column_name").isin(array_columns), count("value")).alias(
            "distinct_count"
        ),
        F.max("length").alias("max_length"),
    )


def _build_profile_struct(field: StructField) -> Column:
    value, length = col(field.name), lit(None)
    if isinstance(field.dataType, ArrayType):
        value, length = lit(None), array_size(value)
    elif isinstance(field.dataType, StringType):
        length = F.length(value)
    elif isinstance(field.dataType, DoubleType):
        value = when(value == 0, 0.0).otherwise(value)
    raw_bytes = value.cast("string").cast("binary")
    value_key = when(
        F.length(raw_bytes) > _MAX_UNHASHED_BYTES, unhex(sha2(raw_bytes, 256))
    ).otherwise(raw_bytes)
    return struct(
        lit(field.name).alias("column_name"),
        value_key.alias("value"),
        length.cast("int").alias("length"),
    )


def validate_movies(
    movies: DataFrame, clean: VersionedTable, quarantine: VersionedTable
) -> dict[str, int]:
    """Overwrite `clean` with valid rows and `quarantine` with invalid rows, listing all failed checks in `faults`.

    The checks catch rows that would break the catalogue's keys or the graph load. Return the failure count per check.
    """
    id_counts = (
        movies.filter(isnotnull("id")).groupBy("id").agg(count("*").alias("copies"))
    )
    duplicate_ids = MaterializedStep(id_counts.filter(col("copies") > 1))
    checks = {
        "null_id": isnull("id"),
        "repeated_id": isnotnull("copies"),
        "null_title": isnull("title"),
        "null_created_at": isnull("created_at"),
        "unnamed_cast": exists("cast_list.original_name", isnull),
    }
    failed_checks = concat_ws(
        ",", *(when(failed, name) for name, failed in checks.items())
    )
    checked = salted_join(movies, duplicate_ids.rows, ["id"], "left").withColumn(
        "faults", failed_checks
    )
    metrics = {name: count_if(col("faults").contains(name)) for name in checks}
    _, report = run_concurrently(
        movies.sparkSession,
        lambda: clean.replace(checked.filter(col("faults") == "")),
        lambda: quarantine.replace(checked.filter(col("faults") != ""), **metrics),
    )
    duplicate_ids.discard()
    log.info("quarantined movies: %s", report)
    return {name: report[name] for name in checks}
