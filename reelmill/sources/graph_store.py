"""Storage for the property graph (:Actor {name})-[:ACTED_IN]->(:Movie {title}), backed by three tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from reelmill.operators.joins import find_new_keys
from reelmill.parallel import run_concurrently
from reelmill.schemas import ACTED_IN, ACTOR_NODE, DELIVERED_ROW, MOVIE_NODE
from reelmill.sources.tables import table_path
from reelmill.sources.versioned import VersionedTable

ACTOR_LABEL = "Actor"
MOVIE_LABEL = "Movie"
ACTED_IN_TYPE = "ACTED_IN"


class GraphStore:
    """Node and edge tables stored under `path`, plus a quarantine table for rejected input rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.movies = VersionedTable(spark, f"{path}/movie_nodes", MOVIE_NODE)
        self.actors = VersionedTable(spark, f"{path}/actor_nodes", ACTOR_NODE)
        self.edges = VersionedTable(spark, f"{path}/acted_in", ACTED_IN)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", DELIVERED_ROW)

    def start_from(self, source_dir: str) -> "GraphStore":
        """Initialize the graph from the movie_nodes, actor_nodes and acted_in tables in `source_dir`."""
        self.movies.start_from(table_path(source_dir, "movie_nodes"))
        self.actors.start_from(table_path(source_dir, "actor_nodes"))
        self.edges.start_from(table_path(source_dir, "acted_in"))
        return self

    def merge(self, links: DataFrame) -> dict:
        """Insert missing nodes, then missing edges, for the (actor, title) pairs and return insert counts per table.

        Each step is idempotent, so an interrupted merge can be safely retried. New edges are never
        visible before their nodes.
        """
        movies_inserted, actors_inserted = self._add_nodes(links)
        edges_inserted = insert_missing(self.edges, links)
        return {
            "movies": movies_inserted,
            "actors": actors_inserted,
            "edges": edges_inserted,
        }

    def replace(self, links: DataFrame) -> None:
        """Overwrite the graph with `links`, which must already be deduplicated.

        New nodes are inserted before the edges are replaced, and stale nodes are removed afterwards.
        """
        had_nodes = bool(self.movies.folders or self.actors.folders)
        self._add_nodes(links)
        self.edges.replace(links)
        if had_nodes:
            run_concurrently(
                self.spark,
                lambda: self.movies.replace(movie_nodes_of(links)),
                lambda: self.actors.replace(actor_nodes_of(links)),
            )

    def fold(self) -> None:
        """Compact the tables so that frequent merges do not accumulate small data directories."""
        for table in (self.movies, self.actors, self.edges, self.quarantine):
            table.fold()

    def _add_nodes(self, links: DataFrame) -> list[int]:
        return run_concurrently(
            self.spark,
            lambda: insert_missing(self.movies, links),
            lambda: insert_missing(
                self.actors, links.withColumnRenamed("actor", "name")
            ),
        )


def union_nodes(movies: DataFrame, actors: DataFrame) -> DataFrame:
    """Return the union of the actor and movie nodes as (kind, name) rows."""
    return actors.select(lit(ACTOR_LABEL).alias("kind"), "name").union(
        movies.select(lit(MOVIE_LABEL), "title")
    )


def explode_edge_endpoints(links: DataFrame) -> DataFrame:
    """Return both endpoints of each edge as (kind, name) rows in a single pass."""
    endpoints = stack(lit(2), lit(ACTOR_LABEL), "actor", lit(MOVIE_LABEL), "title")
    return links.select(endpoints.alias("kind", "name"))


def movie_nodes_of(links: DataFrame) -> DataFrame:
    return links.select("title").distinct()


def actor_nodes_of(links: DataFrame) -> DataFrame:
    return links.select(col("actor").alias("name")).distinct()


def insert_missing(table: VersionedTable, df: DataFrame) -> int:
    """Idempotently append the distinct rows of `df` that are not in `table` and return the number inserted."""
    return table.append(find_new_keys(df.select(*table.schema.names), table.read()))[
        "rows"
    ]
