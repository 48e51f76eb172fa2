"""Extract the subgraph around one actor. For visualisation, choose a low-degree actor or few hops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit

from reelmill.operators.joins import salted_join
from reelmill.sources.scratch import materialize


def neighbourhood(
    acted_in: DataFrame, actor: str | None = None, hops: int = 2
) -> DataFrame:
    """Return the distinct edges within `hops` of `actor` (default: the one with the most titles), each with its `hop`.

    Hop 1 holds the actor's own roles, hop 2 the other roles in those titles, and hop 3 those co-stars' other roles.
    """
    if actor is None:
        title_counts = acted_in.groupBy("actor").agg(
            count_distinct("title").alias("titles")
        )
        source_actor = title_counts.orderBy(desc("titles"), "actor").limit(1)
    else:
        source_actor = acted_in.sparkSession.range(1).select(lit(actor).alias("actor"))
    visited = source_actor.select(
        "actor", lit(None).cast("string").alias("title"), lit(0).alias("hop")
    )
    for hop in range(1, hops + 1):
        join_key = "actor" if hop % 2 else "title"
        frontier = materialize(
            visited.filter(col("hop") == hop - 1).select(join_key).distinct()
        )
        frontier_edges = salted_join(
            acted_in, frontier, [join_key], "left_semi"
        ).select("actor", "title", lit(hop))
        visited = materialize(
            visited.union(frontier_edges)
            .groupBy("actor", "title")
            .agg(F.min("hop").alias("hop"))
        )
    return visited.filter(col("hop") > 0)
