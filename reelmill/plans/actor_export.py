"""Export and read the actor CSV, which flattens the warehouse's cast lists into rows for the graph load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from reelmill.functions.dates import to_utc
from reelmill.operators.credits import cast_names
from reelmill.operators.dedup import first_per_key, nulls_last
from reelmill.schemas import ACTOR_ROW
from reelmill.sources.csv_files import read_csv, stream_csv, write_csv
from reelmill.sources.warehouse import Warehouse

_MOVIE_COLUMNS = ("id", "title", "media_type", "original_language")


def build_actor_rows(movies: DataFrame, movie_key: str = "title") -> DataFrame:
    """Return one row per title and actor, keeping the lowest id. Use `movie_key="id"` to keep remakes separate."""
    order_by = nulls_last(
        *(col_name for col_name in _MOVIE_COLUMNS if col_name != movie_key)
    )
    return first_per_key(
        cast_names(movies, *_MOVIE_COLUMNS), [movie_key, "actor"], order_by
    )


def export_actor_csv(warehouse: Warehouse, path: str, single_file: bool = False) -> int:
    """Overwrite the actor CSV at `path` from the warehouse table and return the number of rows written."""
    return write_csv(build_actor_rows(warehouse.read()), path, single_file)


def read_actor_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read actor CSVs with all columns as strings, since other exporters write ids as 123.0 or 1.23E8."""
    return read_csv(spark, paths, ACTOR_ROW.names)


def stream_actor_csv(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream actor CSVs from `input_dir`. Each file is one delivery, timestamped with its modification time."""
    return stream_csv(spark, input_dir, ACTOR_ROW.names, files_per_batch).select(
        xxhash64("_metadata.file_path").alias("delivery_id"),
        to_utc(col("_metadata.file_modification_time")).alias("exported_at"),
        "*",
    )


def read_own_actor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `export_actor_csv`, casting ids back to integers."""
    return read_actor_csv(spark, path).withColumn("id", col("id").cast("bigint"))
