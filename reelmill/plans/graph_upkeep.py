"""Maintenance jobs that repair the data quality issues found by the graph audits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reelmill.operators.joins import salted_join
from reelmill.parallel import run_concurrently
from reelmill.quality.identity_audits import find_name_variants
from reelmill.sources.graph_store import (
    GraphStore,
    actor_nodes_of,
    insert_missing,
    movie_nodes_of,
)
from reelmill.sources.scratch import MaterializedStep


def repair_graph(graph: GraphStore) -> None:
    """Deduplicate nodes and edges, and restore missing nodes that edges reference. Isolated nodes are kept."""
    edges = graph.edges.read()
    run_concurrently(
        graph.spark,
        lambda: graph.movies.replace(
            graph.movies.read().union(movie_nodes_of(edges)).distinct()
        ),
        lambda: graph.actors.replace(
            graph.actors.read().union(actor_nodes_of(edges)).distinct()
        ),
        lambda: graph.edges.replace(edges.distinct()),
    )


def merge_spellings(graph: GraphStore) -> DataFrame:
    """Merge Actor nodes that differ only in case, whitespace or Unicode form into the spelling with the most titles.

    Returns each replaced `actor` with its `preferred` spelling. Edges are remapped before the old nodes are deleted,
    so a failure in between leaves no dangling edges, and a rerun detects the old nodes as variants with no titles.
    """
    edges = graph.edges.read()
    spellings = edges.unionByName(
        graph.actors.read().toDF("actor"), allowMissingColumns=True
    )
    variants = MaterializedStep(
        find_name_variants(spellings)
        .filter("actor != preferred")
        .select("actor", "preferred")
    )
    if variants.count:
        insert_missing(
            graph.actors, variants.rows.select(col("preferred").alias("name"))
        )
        mapped_edges = salted_join(edges, variants.rows, ["actor"], "left")
        graph.edges.replace(
            mapped_edges.select(
                coalesce("preferred", "actor").alias("actor"), "title"
            ).distinct()
        )
        graph.actors.replace(
            salted_join(
                graph.actors.read(),
                actor_nodes_of(variants.rows),
                ["name"],
                "left_anti",
            )
        )
    return variants.rows
