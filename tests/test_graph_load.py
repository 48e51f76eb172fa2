import pytest

from reelmill.plans.bulk_import import EDGE_HEADER, NODE_HEADER, write_import_files
from reelmill.plans.graph_upkeep import merge_spellings
from reelmill.plans.graph_variants import CrewGraph, IdGraph
from reelmill.schemas import CREDIT_RESPONSE, MOVIE
from reelmill.sources.csv_files import read_csv
from reelmill.sources.graph_store import GraphStore
from tests.builders import cast, create_edges_df, create_df, response, write_table
from tests.compare import assert_same_rows, collect_sorted_rows, collect_column_values


@pytest.fixture
def graph(spark, tmp_path) -> GraphStore:
    """Return a graph with one edge (Ann acted in Hit) and one isolated actor node (Bo)."""
    write_table(tmp_path, "movie_nodes", [{"title": "Hit"}])
    write_table(tmp_path, "actor_nodes", [{"name": "Ann"}, {"name": "Bo"}])
    write_table(tmp_path, "acted_in", [{"actor": "Ann", "title": "Hit"}])
    return GraphStore(spark, str(tmp_path / "graph")).start_from(str(tmp_path))


def stop(*_):
    raise KeyboardInterrupt


def content(graph: GraphStore) -> tuple:
    return (
        collect_column_values(graph.actors.read(), "name"),
        collect_column_values(graph.movies.read(), "title"),
        collect_sorted_rows(graph.edges.read()),
    )


def test_merge_spellings_keeps_variant_with_most_edges(spark, graph):
    graph.merge(create_edges_df(spark, [(" ann", "Hit"), (" ann", "Flop")]))
    assert_same_rows(merge_spellings(graph), [("Ann", " ann")])
    assert content(graph) == (
        [" ann", "Bo"],
        ["Flop", "Hit"],
        [(" ann", "Flop"), (" ann", "Hit")],
    )


def test_merge_spellings_includes_isolated_nodes_and_recovers_from_interrupt(
    spark, graph, monkeypatch
):
    graph.merge(create_edges_df(spark, [("ann", "Flop")]))
    graph.actors.append(spark.sql("SELECT 'bo' AS name"))
    monkeypatch.setattr(graph.actors, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        merge_spellings(graph)
    reopened_graph = GraphStore(spark, graph.path)
    merge_spellings(reopened_graph)
    assert content(reopened_graph) == (
        ["Ann", "Bo"],
        ["Flop", "Hit"],
        [("Ann", "Flop"), ("Ann", "Hit")],
    )


def test_import_files_contain_all_nodes_and_edges(spark, graph, tmp_path):
    title = 'a "b",\nc'
    write_import_files(
        graph.movies.read(),
        graph.actors.read(),
        create_edges_df(spark, [("Bo", title)]),
        str(tmp_path),
    )
    expected_nodes = [
        ("0", "Actor", "Ann"),
        ("1", "Actor", "Bo"),
        ("2", "Movie", "Hit"),
        ("3", "Movie", title),
    ]
    assert_same_rows(
        read_csv(spark, [f"{tmp_path}/nodes"], NODE_HEADER), expected_nodes
    )
    assert_same_rows(
        read_csv(spark, [f"{tmp_path}/edges"], EDGE_HEADER), [("1", "3", "ACTED_IN")]
    )


def test_crew_graph_has_no_duplicates_after_rerun(spark, tmp_path):
    crew = [
        {"original_name": "Ann", "job": job} for job in ("Director", "Writer", "Writer")
    ]
    graph = CrewGraph(spark, str(tmp_path))
    for _ in range(2):
        graph.rebuild(
            create_df(spark, MOVIE, [{"id": 1, "title": "Hit", "crew_list": crew}])
        )
    assert collect_column_values(graph.people.read(), "name") == ["Ann"]
    assert collect_column_values(graph.edges.read(), "job") == ["Director", "Writer"]


def test_id_graph_distinguishes_people_with_same_name_and_counts_null_ids(
    spark, tmp_path
):
    cast_members = [
        {"person_id": person_id, "original_name": "Ann"} for person_id in (1, 2, None)
    ]
    graph = IdGraph(spark, str(tmp_path))
    assert (
        graph.rebuild(
            create_df(
                spark, CREDIT_RESPONSE, [response(1, 9) | {"cast_list": cast_members}]
            )
        )
        == 1
    )
    assert_same_rows(graph.people.read(), [(1, "Ann"), (2, "Ann")])
    assert collect_column_values(graph.movies.read(), "movie_id") == [9]
