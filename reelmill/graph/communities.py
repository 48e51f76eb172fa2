"""Connected components and actor community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from reelmill.graph.cast_graph import CastGraph
from reelmill.graph.messages import Messenger, symmetrize_edges, per_node, repeat
from reelmill.operators.joins import salted_join
from reelmill.sources.graph_store import ACTOR_LABEL, MOVIE_LABEL
from reelmill.sources.scratch import MaterializedStep, materialize

# Nearly all connected actors are within this many co-star steps of each other. Affects performance only.
SMALL_WORLD_STEPS = 6


def find_connected_components(graph: CastGraph) -> DataFrame:
    """Return each node's connected component, labelled by its minimum actor name, with its actor and movie counts.

    A few rounds of minimum-label propagation cover nearly all of a small-world graph. The remaining partial
    components, along long chains, are then merged by `find_component_roots`.
    """
    with Messenger(graph) as messenger:

        def propagate_min_label(actor_labels: DataFrame) -> DataFrame:
            return _min_label(
                messenger.to_actors(_min_label(messenger.to_titles(actor_labels)))
            )

        actor_labels = repeat(
            _init_labels(graph),
            propagate_min_label,
            SMALL_WORLD_STEPS,
            cut_every=SMALL_WORLD_STEPS,
        )
        title_labels = materialize(_min_label(messenger.to_titles(actor_labels)))
        neighbour_labels = (
            messenger.to_actors(title_labels)
            .selectExpr("node", "label AS other")
            .distinct()
        )
        label_pairs = salted_join(
            neighbour_labels,
            actor_labels,
            ["node"],
            skew_from=graph.edges.selectExpr("actor AS node"),
        )
        roots = find_component_roots(
            label_pairs.filter("label != other").selectExpr("label AS node", "other")
        )
    labels = actor_labels.union(title_labels).drop("degree")
    labels_with_roots = salted_join(
        labels, roots.toDF("label", "root"), ["label"], "left"
    )
    nodes = materialize(
        graph.nodes.join(
            labels_with_roots.withColumn("root", coalesce("root", "label")), "node"
        )
    )
    is_actor = col("kind") == ACTOR_LABEL
    component_stats = nodes.groupBy("root").agg(
        F.min(when(is_actor, col("name"))).alias("component"),
        count_if(is_actor).alias("component_actors"),
        count_if(col("kind") == MOVIE_LABEL).alias("component_movies"),
    )
    return salted_join(
        nodes.select("root", "kind", "name"), component_stats, ["root"]
    ).drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node in the undirected (node, other) `edges` to a `root` shared by its connected component.

    Each node links to whichever of itself and its neighbours has the smallest hash, and each group is contracted into
    one node of the next graph. This takes a logarithmic number of passes regardless of path length (Bögeholz et al.,
    "In-database connected component analysis", 2020). Alternate passes use the smallest node id instead, so the
    typical input, stars centred on their smallest node, collapses in one pass.
    """
    remaining = MaterializedStep(edges.distinct())
    if not remaining.count:
        return remaining.rows.toDF("node", "root")
    levels: list[DataFrame] = []
    while remaining.count:
        parents = _link_to_min_neighbour(remaining.rows, seed=len(levels))
        levels.append(parents)
        contracted = salted_join(remaining.rows, parents, ["node"])
        contracted = salted_join(
            contracted,
            parents.toDF("other", "other_root"),
            ["other"],
            skew_from=remaining.rows,
        )
        endpoint_exprs = (
            "least(root, other_root) AS node",
            "greatest(root, other_root) AS other",
        )
        previous = remaining
        remaining = MaterializedStep(
            contracted.filter("root != other_root")
            .selectExpr(*endpoint_exprs)
            .distinct()
        )
        previous.discard()

    roots = levels.pop()
    for level in reversed(levels):
        resolved = salted_join(level, roots.toDF("root", "final"), ["root"], "left")
        roots = resolved.select("node", coalesce("final", "root").alias("root"))
    return materialize(roots)


def _link_to_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    rank_template = f"xxhash64({{}}, {seed})" if seed % 2 else "0"
    node_key, neighbour_key = (
        f"struct({rank_template.format(endpoint)} AS rank, {endpoint} AS root)"
        for endpoint in ("node", "other")
    )
    return materialize(
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr(f"least({node_key}, min({neighbour_key})).root AS root"))
    )


def _init_labels(graph: CastGraph) -> DataFrame:
    return graph.actors.select("node", "degree", col("node").alias("label"))


def _min_label(messages: DataFrame) -> DataFrame:
    return per_node(messages, "min(label) AS label")


def detect_communities(graph: CastGraph, iterations: int = 10) -> DataFrame:
    """Return each actor's community and its size, using label propagation seeded with one label per actor."""
    with Messenger(graph) as messenger:
        labels = propagate_labels(messenger, _init_labels(graph), iterations)
    label_names = graph.actors.selectExpr("node AS label", "name AS community")
    communities = label_names.join(
        labels.groupBy("label").agg(count("*").alias("community_size")), "label"
    )
    return graph.by_actor_name(
        salted_join(labels, communities, ["label"]).select(
            "node", "community", "community_size"
        )
    )


def propagate_labels(
    messenger: Messenger, actor_labels: DataFrame, iterations: int
) -> DataFrame:
    """Run label propagation. In each iteration titles, then actors, adopt their neighbours' most frequent `label`."""

    def update_labels(labels: DataFrame) -> DataFrame:
        return most_frequent_label(
            messenger.to_actors(most_frequent_label(messenger.to_titles(labels)))
        )

    return repeat(actor_labels, update_labels, iterations, cut_every=5)


def most_frequent_label(messages: DataFrame) -> DataFrame:
    """Return the label each node received most often, breaking ties by the smallest label."""
    label_counts = messages.groupBy("node", "degree", "label").count()
    return per_node(label_counts, "min_by(label, struct(-count, label)) AS label")
