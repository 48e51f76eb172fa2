"""Streaming ingestion of export files and actor deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.streaming import StreamingQuery

from reelmill.parallel import run_concurrently
from reelmill.plans.graph_load import is_link, rejects_of
from reelmill.schemas import ACTED_IN, TIMESTAMP, build_struct
from reelmill.sources import files
from reelmill.sources.export import parse_lines
from reelmill.sources.graph_store import GraphStore
from reelmill.sources.lake import Lake
from reelmill.sources.scratch import MaterializedStep
from reelmill.streaming.job import StreamJob, UpsertTable, trigger

DELIVERED_EDGE_SCHEMA = build_struct(
    ACTED_IN, first_delivered=TIMESTAMP, last_delivered=TIMESTAMP
)


def start_export_ingest(
    lines: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append each export line to the lake or its quarantine. Spark's file sink guarantees exactly-once writes."""
    writer = (
        parse_lines(lines)
        .writeStream.partitionBy("status")
        .trigger(**trigger(interval))
    )
    return writer.start(
        lake.path,
        "parquet",
        compression="snappy",
        checkpointLocation=f"{lake.path}/_checkpoint",
    )


class GraphMergeJob(StreamJob):
    """Merges deliveries into `graph` and tracks each edge's first and last delivery time in a separate table."""

    def __init__(self, graph: GraphStore):
        super().__init__(graph.spark, graph.path)
        self.graph = graph
        self.deliveries = UpsertTable(
            graph.spark,
            f"{graph.path}/deliveries",
            DELIVERED_EDGE_SCHEMA,
            _aggregate_delivery_times,
        )
        self._opening = files.load_or_compute_json(
            graph.spark,
            f"{graph.path}/_opening",
            lambda: {"edges": graph.edges.version},
        )

    def start(self, rows: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(rows, interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        timestamp_cols = dict.fromkeys(
            ("first_delivered", "last_delivered"), col("exported_at")
        )
        edges, _ = run_concurrently(
            self.spark,
            lambda: MaterializedStep(
                _aggregate_delivery_times(
                    batch_df.filter(is_link()).withColumns(timestamp_cols)
                )
            ),
            lambda: self.graph.quarantine.append(rejects_of(batch_df), batch_id),
        )
        run_concurrently(
            self.spark,
            lambda: self.graph.merge(edges.rows),
            lambda: self.deliveries.upsert(edges.rows, batch_id),
        )
        edges.discard()
        self.graph.fold()

    def read(self) -> DataFrame:
        """Return every distinct edge with its delivery times, which are null if it was never delivered.

        `is_new` is true for edges that were not in the graph before the stream first started.
        """
        initial_version = self._opening["edges"]
        edges_df = (
            self.deliveries.table.read()
            .unionByName(
                self.graph.edges.read_since(initial_version), allowMissingColumns=True
            )
            .withColumn("is_new", lit(True))
            .unionByName(
                self.graph.edges.read(initial_version).withColumn("is_new", lit(False)),
                allowMissingColumns=True,
            )
        )
        return _aggregate_delivery_times(edges_df, bool_and("is_new").alias("is_new"))


def _aggregate_delivery_times(rows: DataFrame, *others: Column) -> DataFrame:
    return rows.groupBy(*ACTED_IN.names).agg(
        *others,
        F.min("first_delivered").alias("first_delivered"),
        F.max("last_delivered").alias("last_delivered"),
    )
