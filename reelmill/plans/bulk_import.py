"""Node and edge files for a graph database's offline importer, which is far faster than merging row by row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmill.operators.joins import salted_join
from reelmill.operators.ranking import number_rows
from reelmill.parallel import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.graph_store import (
    ACTED_IN_TYPE,
    ACTOR_LABEL,
    MOVIE_LABEL,
    union_nodes,
    explode_edge_endpoints,
)
from reelmill.sources.scratch import materialize

# Column headers in the format expected by property-graph bulk importers.
NODE_HEADER = (":ID", ":LABEL", "text")
EDGE_HEADER = (":START_ID", ":END_ID", ":TYPE")


def write_import_files(
    movies: DataFrame, actors: DataFrame, edges: DataFrame, path: str
) -> DataFrame:
    """Write CSV files to `path`/nodes and `path`/edges, and return the edges with their node ids.

    Node ids are consecutive from 0, with actors before movies and each sorted by code point. Edge endpoints
    missing from the node tables are added as nodes.
    """
    nodes = number_rows(
        explode_edge_endpoints(edges).union(union_nodes(movies, actors)).distinct(),
        ["kind", "name"],
        "number",
    )
    actor_ids = (
        nodes.filter(col("kind") == ACTOR_LABEL)
        .select("name", "number")
        .toDF("actor", "start_id")
    )
    movie_ids = (
        nodes.filter(col("kind") == MOVIE_LABEL)
        .select("name", "number")
        .toDF("title", "end_id")
    )

    def write_edges() -> DataFrame:
        with_start_id = salted_join(
            edges.distinct(), actor_ids, ["actor"], skew_from=edges
        )
        joined = salted_join(with_start_id, movie_ids, ["title"], skew_from=edges)
        edge_rows = materialize(joined.select("start_id", "end_id", "actor", "title"))
        write_csv(
            edge_rows.select("start_id", "end_id", lit(ACTED_IN_TYPE)).toDF(
                *EDGE_HEADER
            ),
            f"{path}/edges",
        )
        return edge_rows

    node_rows = nodes.select("number", "kind", "name").toDF(*NODE_HEADER)
    return run_concurrently(
        edges.sparkSession, write_edges, lambda: write_csv(node_rows, f"{path}/nodes")
    )[0]
