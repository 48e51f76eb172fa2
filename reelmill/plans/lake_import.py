"""Load existing Parquet data with either the current or the legacy schema into the warehouse."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, transform, when
from pyspark.sql.types import DataType, DoubleType, StringType, TimestampType

from reelmill.functions.dates import to_utc, parse_instant
from reelmill.operators.columns import (
    conform_to_schema,
    empty_dataframe,
    require_columns,
)
from reelmill.schemas import DATE_COLUMNS, JSON_KEYS, MOVIE
from reelmill.sources import files
from reelmill.sources.generations import latest_generation_path
from reelmill.sources.lake import OLD_DEPARTMENT_FIELD
from reelmill.sources.readiness import require_dataset
from reelmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# At or above this magnitude, a double cannot distinguish consecutive integers.
_INEXACT_DOUBLE_THRESHOLD = 2**53


def load_lake(warehouse: Warehouse, path: str) -> dict:
    """Append the Parquet data at `path` unless the same files were already loaded. Creates the table if missing.

    Returns the number of rows appended and the number of source ids that may have lost precision. Rows with
    such ids are still loaded.
    """
    spark = warehouse.spark
    path = latest_generation_path(warehouse.spark, path)
    require_dataset(spark, path, "the Parquet data to load")
    raw_df = spark.read.parquet(path, recursiveFileLookup=True)
    # Lakes written by this library also contain quarantined lines, which must be filtered out.
    movies = conform_to_current_schema(
        raw_df.filter(isnull("rejected_text"))
        if "rejected_text" in raw_df.columns
        else raw_df
    )
    warehouse.restore()
    if not warehouse.exists():
        warehouse.publish(empty_dataframe(spark, MOVIE))
    appended_count = warehouse.append(movies, f"lake-{files.fingerprint(spark, path)}")
    has_double_ids = isinstance(raw_df.schema["id"].dataType, DoubleType)
    suspect_id_count = (
        movies.filter(may_have_lost_precision(col("id"))).count()
        if has_double_ids
        else 0
    )
    if suspect_id_count:
        log.warning(
            "%d ids in %s are at least 2^53 in magnitude, so rounding may have changed them",
            suspect_id_count,
            path,
        )
    return {"rows": appended_count, "doubtful_ids": suspect_id_count}


def may_have_lost_precision(movie_id: Column) -> Column:
    """Return whether an id is large enough to have lost precision when stored as a double."""
    return coalesce(
        (movie_id >= _INEXACT_DOUBLE_THRESHOLD)
        | (movie_id <= -_INEXACT_DOUBLE_THRESHOLD),
        lit(False),
    )


def conform_to_current_schema(df: DataFrame) -> DataFrame:
    """Rename and cast the 18 movie columns to the current schema. Doubles that do not cast exactly to bigint become null."""
    movies = df.withColumnsRenamed({key: name for name, key in JSON_KEYS.items()})
    require_columns(movies, MOVIE)
    types = {field.name: field.dataType for field in movies.schema}
    conversions = {
        name: _as_integer(col(name), types[name]) for name in ("id", "vote_count")
    }
    conversions["genre_ids"] = transform(
        "genre_ids", lambda genre: _as_integer(genre, types["genre_ids"].elementType)
    )
    conversions |= {
        name: _as_timestamp(col(name), types[name]) for name in DATE_COLUMNS
    }
    if OLD_DEPARTMENT_FIELD in types["cast_list"].elementType.names:
        conversions["cast_list"] = transform(
            "cast_list",
            lambda credit: credit.withField(
                "known_for_department", credit[OLD_DEPARTMENT_FIELD]
            ),
        )
    return conform_to_schema(movies.withColumns(conversions), MOVIE)


def _as_integer(number: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, DoubleType):
        return number
    # The cast alone would saturate at 2^63 and truncate fractional values.
    integer = number.try_cast("bigint")
    return when((number < float(2**63)) & (integer.cast("double") == number), integer)


def _as_timestamp(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return parse_instant(value)
    return to_utc(value) if isinstance(data_type, TimestampType) else value
