"""Integrity and key skew audits for the stored graph and its input deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.sources.graph_store import (
    ACTOR_LABEL,
    MOVIE_LABEL,
    union_nodes,
    explode_edge_endpoints,
)
from reelmill.sources.scratch import materialize


def audit_graph_integrity(
    movies: DataFrame, actors: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return one row per integrity problem: a duplicate node or edge, an orphan node or a dangling edge."""
    copies, kind = col("copies"), col("kind")
    # Filter out valid nodes here, so the edges are joined only with the few missing ones.
    invalid_nodes = materialize(
        explode_edge_endpoints(edges)
        .withColumn("listed", lit(False))
        .union(union_nodes(movies, actors).withColumn("listed", lit(True)))
        .groupBy("kind", "name")
        .agg(count_if("listed").alias("copies"), bool_and("listed").alias("orphan"))
        .filter((copies != 1) | col("orphan"))
    )
    node_problems = invalid_nodes.select(
        _explode_problems(
            when(copies > 1, concat(lit("repeated_"), lower(kind))),
            when(col("orphan"), concat(lit("orphan_"), lower(kind))),
        ),
        when(kind == ACTOR_LABEL, col("name")).alias("actor"),
        when(kind == MOVIE_LABEL, col("name")).alias("title"),
        "copies",
    )

    checked_edges = edges.groupBy("actor", "title").agg(count("*").alias("copies"))
    for label, endpoint in ((ACTOR_LABEL, "actor"), (MOVIE_LABEL, "title")):
        missing_nodes = invalid_nodes.filter((kind == label) & (copies == 0)).select(
            "name", lit(True)
        )
        checked_edges = salted_join(
            checked_edges,
            missing_nodes.toDF(endpoint, f"no_{endpoint}"),
            [endpoint],
            "left",
            skew_from=edges,
        )
    edge_problem = _explode_problems(
        when(copies > 1, "repeated_edge"),
        when(col("no_title"), "edge_without_movie"),
        when(col("no_actor"), "edge_without_actor"),
    )
    return node_problems.union(
        checked_edges.select(edge_problem, "actor", "title", "copies")
    )


def find_hot_keys(cast_rows: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return the titles and actors that appear in at least a `min_support` fraction of the delivered rows.

    The first pass builds a Misra-Gries summary with 2/`min_support` counters per column, which has no false
    negatives. The second counts only those candidates. Neither pass shuffles the long tail of names.
    """
    # A single task merges the summaries, so cap their number at the shuffle partition count regardless of input size.
    coalesced = cast_rows.coalesce(get_shuffle_partitions(cast_rows.sparkSession))
    frequent_items = coalesced.stat.freqItems(["actor", "title"], min_support / 2).toDF(
        "actor", "title"
    )
    candidates = explode_edge_endpoints(frequent_items).select(
        "kind", explode("name").alias("name"), lit(True).alias("candidate")
    )
    key_counts = (
        explode_edge_endpoints(cast_rows)
        .join(broadcast(candidates), ["kind", "name"], "left")
        .groupBy("kind", when(col("candidate"), col("name")).alias("name"))
        .agg(count("*").alias("row_estimate"))
    )
    # Non-candidate rows are grouped under a null name, so the counts for each kind sum to the total row count.
    total = F.sum("row_estimate").over(Window.partitionBy("kind"))
    is_hot = isnotnull("name") & (col("row_estimate") / col("total") >= min_support)
    return key_counts.withColumn("total", total).filter(is_hot).drop("total")


def _explode_problems(*problems: Column) -> Column:
    return explode(array_compact(array(*problems))).alias("problem")
