"""The document store: all ingested movies, partitioned by creation date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelmill.functions.dates import parse_day
from reelmill.schemas import DOCUMENT, LONG, build_struct
from reelmill.sources.sliced import PartitionedTable
from reelmill.sources.versioned import VersionedTable


def creation_day() -> Column:
    """Return a document's creation date from `created_at`, falling back to parsing `created_at_text`."""
    return coalesce("created_at", parse_day(col("created_at_text"))).cast("date")


class DocumentStore(PartitionedTable):
    """The document table at `path`, with the ids of removed documents tracked in `withdrawn`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DOCUMENT, creation_day())
        self.withdrawn = VersionedTable(
            spark, f"{path}/withdrawn", build_struct(id=LONG)
        )

    def known_ids(self) -> DataFrame:
        """Return the stored and withdrawn ids, which ingestion must not add again."""
        stored_ids = self.read().select("id")
        return (
            stored_ids.union(self.withdrawn.read())
            if self.withdrawn.folders
            else stored_ids
        )

    def last_doc_id(self) -> int:
        return self.read().agg(coalesce(F.max("doc_id"), lit(0))).first()[0]
