"""Cascading deletion of withdrawn movies from the store, the warehouse and the graph."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, isnull, lit

from reelmill.operators.columns import empty_dataframe, conform_allow_missing
from reelmill.operators.credits import cast_names
from reelmill.operators.joins import salted_join, find_new_keys
from reelmill.plans.graph_load import is_link
from reelmill.schemas import ACTED_IN, LONG, TEXT, build_struct
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.graph_store import actor_nodes_of, insert_missing, movie_nodes_of
from reelmill.sources.readiness import has_matching_rows
from reelmill.sources.scratch import materialize
from reelmill.sources.versioned import VersionedTable

DELETION = build_struct(table_name=TEXT, id=LONG, actor=TEXT, title=TEXT, removed=LONG)


def withdraw(catalogue: Catalogue, ids: DataFrame) -> DataFrame:
    """Delete the movies with these `ids` and exclude them from future harvests. Return deleted keys and row counts.

    An edge is deleted if it derives only from withdrawn rows, and a node if that leaves it orphaned. The graph is
    updated first, while those rows still exist, and the edges to delete are persisted until their nodes are cleaned
    up, so an interrupted withdrawal is safe to rerun.
    """
    catalogue.require_store()
    store = catalogue.store
    warehouse = catalogue.warehouse
    graph = catalogue.graph
    published = warehouse.read()
    insert_missing(store.withdrawn, ids.select(col("id").cast("long")).dropna())
    withdrawn_ids = store.withdrawn.read()

    pending_deletes = VersionedTable(
        graph.spark, f"{graph.path}/withdrawn_edges", ACTED_IN
    )
    movies = store.read().unionByName(published, allowMissingColumns=True)
    insert_missing(
        pending_deletes,
        salted_join(
            graph.edges.read(),
            _find_exclusive_edges(withdrawn_ids, movies),
            ACTED_IN.names,
            "left_semi",
        ),
    )
    edges_to_delete = pending_deletes.read()
    deleted = {"acted_in": _delete(graph.edges, edges_to_delete)}
    node_tables = {
        "movie_nodes": (graph.movies, movie_nodes_of),
        "actor_nodes": (graph.actors, actor_nodes_of),
    }
    for name, (table, get_nodes) in node_tables.items():
        deleted[name] = _delete(
            table,
            materialize(
                find_new_keys(get_nodes(edges_to_delete), get_nodes(graph.edges.read()))
            ),
        )
    pending_deletes.replace(empty_dataframe(graph.spark, ACTED_IN))

    deleted["warehouse_movies"] = _count_matches(published, withdrawn_ids)
    if has_matching_rows(deleted["warehouse_movies"], col("removed") > 0):
        warehouse.publish(salted_join(published, withdrawn_ids, ["id"], "left_anti"))
    deleted["stored_movies"] = _delete(store, withdrawn_ids)

    tagged = (df.withColumn("table_name", lit(name)) for name, df in deleted.items())
    conformed = (
        conform_allow_missing(df.withColumnRenamed("name", "actor"), DELETION)
        for df in tagged
    )
    return functools.reduce(DataFrame.union, conformed)


def _find_exclusive_edges(withdrawn_ids: DataFrame, movies: DataFrame) -> DataFrame:
    edges = cast_names(movies, "id", "title").filter(is_link())
    flagged = salted_join(
        edges, withdrawn_ids.withColumn("withdrawn", lit(True)), ["id"], "left"
    )
    edge_status = flagged.groupBy(*ACTED_IN.names).agg(
        bool_or(isnull("withdrawn")).alias("stays")
    )
    return materialize(edge_status.filter("NOT stays").drop("stays"))


def _count_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each of the distinct `keys` found in `df`, with its row count as `removed`."""
    matched = salted_join(df.select(*keys.columns), keys, keys.columns, "left_semi")
    return materialize(matched.groupBy(*keys.columns).agg(count("*").alias("removed")))


def _delete(table: VersionedTable, keys: DataFrame) -> DataFrame:
    matches = _count_matches(table.read(), keys)
    table.update(
        lambda df: df.join(matches, keys.columns, "left_semi"),
        lambda df: salted_join(df, matches, keys.columns, "left_anti"),
    )
    return matches
