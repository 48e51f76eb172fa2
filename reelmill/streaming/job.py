"""Shared streaming components: a checkpointed base job and a table for micro-batch upserts."""

import abc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmill.sources.versioned import Transform, VersionedTable


def trigger(interval: str | None) -> dict:
    """Return trigger options to run every `interval` (e.g. "1 minute") or, if unset, process available data and stop."""
    return {"processingTime": interval} if interval else {"availableNow": True}


class StreamJob(abc.ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `path` and resume on restart.

    Spark replays the unfinished micro-batch after a restart, so each table must either skip batches that it has
    already committed or be written idempotently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abc.abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abc.abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest micro-batch."""

    def _start(
        self, stream_df: DataFrame, interval: str | None, output_mode: str = "append"
    ) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            self.write_batch
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(**trigger(interval))
            .start()
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size rather than table size.

    `merge` reduces rows to one per key and must be associative and commutative, like min and max. Each batch is
    merged and appended, and the accumulated batches are merged again on read. When there are more than
    `max_folders` folders, the newer, smaller ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Transform,
        max_folders: int = 16,
    ):
        self.table = VersionedTable(spark, path, schema)
        self._merge = merge
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        return self._merge(self.table.read())

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, skipping it if it has already been committed."""
        self.table.append(
            self._merge(batch_df.select(*self.table.schema.names)), batch_id
        )
        self.table.fold(self._max_folders, self._merge)
