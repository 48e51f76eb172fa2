"""Degrees of separation: single-source shortest paths between actors, using breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmill.graph.cast_graph import CastGraph
from reelmill.graph.messages import Messenger, per_node
from reelmill.sources.scratch import MaterializedStep, read_steps


def compute_separation(graph: CastGraph, source: str | None = None) -> DataFrame:
    """Return each actor's distance from `source` in co-star steps, and their smallest (actor, title) predecessor.

    `source` is an actor name and defaults to the actor with the most titles.
    """
    null_node_id = lit(None).cast("long")
    source_node = (
        graph.busiest_actors(1)
        if source is None
        else graph.actors.filter(col("name") == source)
    )
    source_node = source_node.select(
        "node",
        "degree",
        null_node_id.alias("via_actor"),
        null_node_id.alias("via_title"),
    )
    levels = [MaterializedStep(source_node.withColumn("distance", lit(0)))]
    with Messenger(graph) as messenger:
        while levels[-1].count:
            frontier = levels[-1].rows.selectExpr("node", "degree", "node AS via_actor")
            titles = per_node(
                messenger.to_titles(frontier),
                "struct(min(via_actor) AS actor, node AS title) AS via",
            )
            candidates = per_node(
                messenger.to_actors(titles), "min(via) AS via"
            ).selectExpr(
                "node",
                "degree",
                "via.actor AS via_actor",
                "via.title AS via_title",
                f"{len(levels)} AS distance",
            )
            # Any already visited co-star of the frontier is in the current or previous level.
            levels.append(
                MaterializedStep(
                    candidates.join(
                        read_steps(messenger.spark, levels[-2:]), "node", "left_anti"
                    )
                )
            )
    distances = read_steps(graph.spark, levels).select(
        "node", "distance", "via_actor", "via_title"
    )
    return graph.by_actor_name(graph.named(distances, "via_actor", "via_title"))
