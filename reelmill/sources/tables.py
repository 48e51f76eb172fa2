"""Batch and streaming readers for named input tables in a folder.

A table is stored at `<folder>/<name>.parquet`, or as JSON Lines at `<folder>/<name>.json`. Either may be a single
file or a folder of files. `schemas.TABLES` defines the table names and schemas.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.operators.columns import empty_dataframe
from reelmill.schemas import TABLES
from reelmill.sources import files
from reelmill.sources.readiness import MissingInputError, require_dataset


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{file_format}"


def locate_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Return a table's path and file format. Parquet takes precedence and is the default for a missing table."""
    for file_format in ("parquet", "json"):
        if files.exists(spark, path := table_path(folder, name, file_format)):
            return path, file_format
    return table_path(folder, name), "parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with its declared schema or a narrower one. Raises `MissingInputError` if missing or incomplete."""
    path, file_format = locate_table(spark, folder, name)
    require_dataset(spark, path, f"the table {name}")
    return spark.read.load(path, file_format, schema or TABLES[name], mode="FAILFAST")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_table_or_empty(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    try:
        return read_table(spark, folder, name, schema)
    except MissingInputError:
        return empty_dataframe(spark, schema or TABLES[name])


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream a table's files, reading at most `files_per_batch` per micro-batch."""
    path, file_format = locate_table(spark, folder, name)
    if files.is_file(spark, path):
        # The streaming reader requires a folder or a glob pattern, so pass a single file as a glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(
        path, file_format, schema or TABLES[name], mode="FAILFAST", **rate_limit
    )
