"""Iterative message passing along the graph's edges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, stack

from reelmill.graph.cast_graph import CastGraph
from reelmill.operators.sizing import estimate_task_count
from reelmill.session import build_iterative_session
from reelmill.settings import ROWS_PER_KEY
from reelmill.sources.scratch import MaterializedStep

_ACTOR_TO_TITLE_COLUMNS = ("actor", "actor_degree", "title", "title_degree")
_TITLE_TO_ACTOR_COLUMNS = ("title", "title_degree", "actor", "actor_degree")


class Messenger:
    """Sends (node, degree, values...) rows to each of the node's neighbours. Use as a context manager.

    The edges are partitioned, sorted and cached once, so each step shuffles only the messages. To handle skew,
    the edges of hub nodes are split into shards that each get a copy of the hub's row, and the caller's aggregation
    combines messages before the shuffle. Lost cached partitions are recomputed from the materialized edges.
    """

    def __init__(self, graph: CastGraph, weight: int = 1):
        """`weight` is the cost per edge and step, relative to processing one small row."""
        self.spark = build_iterative_session(
            graph.spark, estimate_task_count(graph.spark, graph.edge_count * weight)
        )
        self._edges = graph.edge_table.rows_in(self.spark)
        edges_per_shard = ROWS_PER_KEY.of(graph.spark)
        self._shards = f"ceil(degree / {edges_per_shard})"
        self._has_hubs = graph.max_degree > edges_per_shard
        self._keys = ["node", "_shard"] if self._has_hubs else ["node"]
        self._cached: dict[tuple, DataFrame] = {}

    def __enter__(self) -> "Messenger":
        return self

    def __exit__(self, *_) -> None:
        for edges in self._cached.values():
            edges.unpersist()

    def to_titles(self, actors: DataFrame) -> DataFrame:
        return self._send(actors, _ACTOR_TO_TITLE_COLUMNS)

    def to_actors(self, titles: DataFrame) -> DataFrame:
        return self._send(titles, _TITLE_TO_ACTOR_COLUMNS)

    def to_neighbours(self, nodes: DataFrame) -> DataFrame:
        return self._send(nodes, _ACTOR_TO_TITLE_COLUMNS, _TITLE_TO_ACTOR_COLUMNS)

    def _send(self, senders: DataFrame, *directions: tuple) -> DataFrame:
        value_columns = [
            name for name in senders.columns if name not in ("node", "degree")
        ]
        if self._has_hubs:
            senders = senders.selectExpr(
                "*", f"explode(sequence(0, {self._shards} - 1)) AS _shard"
            )
            senders = senders.repartition(*self._keys)
        joined = self._arcs(directions).join(senders, self._keys)
        messages = joined.selectExpr(
            "_to AS node", "_to_degree AS degree", *value_columns
        )
        # Without hubs, one shuffle by receiver is reused by the caller's per-node aggregations and the next step.
        return messages if self._has_hubs else messages.repartition("node")

    def _arcs(self, directions: tuple) -> DataFrame:
        if directions not in self._cached:
            endpoints = stack(
                lit(len(directions)),
                *(name for direction in directions for name in direction),
            )
            self._cached[directions] = (
                self._edges.select(
                    endpoints.alias("node", "degree", "_to", "_to_degree")
                )
                .withColumn("_shard", expr(f"pmod(xxhash64(_to), {self._shards})"))
                .select(*self._keys, "_to", "_to_degree")
                .repartition(*self._keys)
                .sortWithinPartitions(*self._keys)
                .persist()
            )
        return self._cached[directions]


def per_node(messages: DataFrame, agg_expr: str) -> DataFrame:
    """Aggregate each node's messages with `agg_expr`. SQL strings are faster to build in loops than Column objects."""
    return messages.groupBy("node", "degree").agg(expr(agg_expr))


def repeat(
    initial_state: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    iterations: int,
    cut_every: int,
) -> DataFrame:
    """Apply `update_fn` repeatedly, materializing the state every `cut_every` iterations and after the last one."""
    state, checkpoint = initial_state, None
    for iteration in range(1, iterations + 1):
        state = update_fn(state)
        if iteration % cut_every == 0 or iteration == iterations:
            prev_checkpoint = checkpoint
            checkpoint = MaterializedStep(state)
            state = checkpoint.rows_in(initial_state.sparkSession)
            if prev_checkpoint:
                prev_checkpoint.discard()
    return state


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected (node, other) edge into two directed edges."""
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )
