"""Temporary write targets for running jobs without modifying the original tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.sources.document_store import DocumentStore
from reelmill.sources.graph_store import GraphStore
from reelmill.sources.scratch import scratch_path
from reelmill.sources.tables import table_path
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.warehouse import Warehouse


def create_temp_table(
    spark: SparkSession, prefix: str, schema: StructType
) -> VersionedTable:
    return VersionedTable(spark, scratch_path(spark, prefix), schema)


def write_temp_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a new temporary table and read it back."""
    table = create_temp_table(df.sparkSession, prefix, df.schema)
    table.replace(df)
    return table.read()


def create_temp_store(spark: SparkSession, data_dir: str) -> DocumentStore:
    """Create a temporary copy of the document store in `data_dir`."""
    return DocumentStore(spark, scratch_path(spark, "store")).start_from(
        table_path(data_dir, "stored_movies")
    )


def create_temp_graph(spark: SparkSession, data_dir: str) -> GraphStore:
    """Create a temporary copy of the graph in `data_dir`."""
    return GraphStore(spark, scratch_path(spark, "graph")).start_from(data_dir)


def temp_database_name() -> str:
    return f"trial_{uuid.uuid4().hex}"


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Return a temporary warehouse whose database and table do not exist yet."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), temp_database_name())
