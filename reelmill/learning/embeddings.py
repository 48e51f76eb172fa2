"""Unit-length embeddings for actors and titles, in which connected nodes are close together."""

from pyspark.sql import DataFrame

from reelmill.functions.vectors import elementwise_array_sql, elementwise_sum_sql
from reelmill.graph.cast_graph import CastGraph
from reelmill.graph.messages import Messenger, per_node, repeat
from reelmill.sources.scratch import materialize


def compute_node_embeddings(
    graph: CastGraph, dimensions: int = 32, iterations: int = 2
) -> DataFrame:
    """Compute each node's `embedding` from the graph structure alone.

    Title vectors are initialized by hashing the title text. Actors and titles are then alternately updated to the
    normalized mean of their neighbours (Rychalska et al., "Cleora", 2021). More iterations smooth each vector over a
    larger neighbourhood. There is no shared parameter table, so no single machine accumulates state.
    """
    init_sql = elementwise_array_sql("xxhash64(name, {i}) / pow(2, 63)", dimensions)
    sum_sql = elementwise_array_sql("sum(embedding[{i}])", dimensions)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return _l2_normalize(per_node(messages, f"{sum_sql} AS embedding"), dimensions)

    with Messenger(graph, weight=dimensions // 4) as messenger:

        def propagate(titles: DataFrame) -> DataFrame:
            return aggregate_messages(
                messenger.to_titles(aggregate_messages(messenger.to_actors(titles)))
            )

        titles = _l2_normalize(
            graph.titles.selectExpr("node", "degree", f"{init_sql} AS embedding"),
            dimensions,
        )
        titles = repeat(titles, propagate, iterations, cut_every=2)
        actors = materialize(aggregate_messages(messenger.to_actors(titles)))
    return graph.nodes.join(actors.union(titles), "node").select(
        "kind", "name", "embedding"
    )


def _l2_normalize(vectors: DataFrame, dimensions: int) -> DataFrame:
    squared_norm_sql = elementwise_sum_sql("pow(embedding[{i}], 2)", dimensions)
    normalized_sql = elementwise_array_sql("float(embedding[{i}] * scale)", dimensions)
    with_scale = vectors.selectExpr("*", f"1 / sqrt({squared_norm_sql}) AS scale")
    return with_scale.selectExpr("node", "degree", f"{normalized_sql} AS embedding")
