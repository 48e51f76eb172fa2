"""Query entry points that run the graph algorithms on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.graph.betweenness import betweenness
from reelmill.graph.centrality import compute_core_numbers, pagerank, reach
from reelmill.graph.communities import detect_communities, find_connected_components
from reelmill.graph.neighbourhood import neighbourhood
from reelmill.graph.paths import compute_separation
from reelmill.graph.similarity import find_similar_titles
from reelmill.sources.tables import read_table
from reelmill.sources.trial import write_temp_table


def actor_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hop subgraph of the actor with the most titles: those titles and their full casts."""
    return neighbourhood(read_table(spark, data_dir, "acted_in"))
