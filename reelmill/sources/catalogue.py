"""Storage locations for each pipeline stage of a catalogue."""

import functools

from pyspark.sql import SparkSession

from reelmill.sources.document_store import DocumentStore
from reelmill.sources.generations import list_generations
from reelmill.sources.graph_store import GraphStore
from reelmill.sources.lake import Lake
from reelmill.sources.readiness import MissingInputError
from reelmill.sources.warehouse import Warehouse


class Catalogue:
    """The document store, export, lake, warehouse, actor CSV and graph under `root`, each created on first write."""

    def __init__(self, spark: SparkSession, root: str, database: str = "warehouse"):
        self.spark, self.root = spark, root
        self.store = DocumentStore(spark, f"{root}/store")
        self.export_path = f"{root}/export"
        self.lake = Lake(spark, f"{root}/lake")
        self.warehouse = Warehouse(spark, f"{root}/warehouse", database)
        self.csv_path = f"{root}/actors"

    @functools.cached_property
    def graph(self) -> GraphStore:
        return GraphStore(self.spark, f"{self.root}/graph")

    def unused_folders(self) -> list[str]:
        """List folders used only by older versions, snapshots and generations, for a retention policy to remove."""
        tables = (
            self.store,
            self.graph.movies,
            self.graph.actors,
            self.graph.edges,
            self.graph.quarantine,
        )
        output_paths = (self.export_path, self.lake.path, self.csv_path)
        return [
            *(folder for table in tables for folder in table.unused_folders()),
            *(
                folder
                for path in output_paths
                for folder in list_generations(self.spark, path)[:-1]
            ),
            *self.warehouse.unused_folders(),
        ]

    def require_store(self) -> None:
        if not self.store.exists:
            raise MissingInputError(f"the document store is missing: {self.store.path}")
