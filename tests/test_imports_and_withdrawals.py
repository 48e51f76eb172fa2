"""Tests for importing existing Parquet data, ingesting raw listing entries, and withdrawing movies."""

import datetime
import json

import pytest
from pyspark.sql.functions import lit

from reelmill import commands
from reelmill.plans.declared_types import with_declared_types, write_declared
from reelmill.plans.harvest import Landed, harvest
from reelmill.plans.queries import keep_unknown_fields
from reelmill.plans.republish import republish
from reelmill.plans.whole_entries import harvest_raw_entries
from reelmill.plans.withdrawal import withdraw
from reelmill.schemas import (
    DOCUMENT,
    EXPORT_LINE,
    FEED_PAGE,
    MOVIE,
    RAW_PAGE_RESPONSE,
    UNTYPED_MOVIE,
)
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.lake import Lake
from reelmill.sources.readiness import MissingInputError
from tests.builders import DAY_1, cast, create_edges_df, create_df, start_of_day, page
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    collect_column_values,
)

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def test_load_lake_is_idempotent_and_reports_imprecise_ids(spark, tmp_path, database):
    def load(directory: str) -> dict:
        return commands.load_lake(
            spark, f"{tmp_path}/root", f"{tmp_path}/{directory}", database, "imported"
        )

    ids = [7, 2**53 + 1, 2**63 - 1, None]
    rows = [
        {"id": movie_id, "cast_list": cast("Ann"), "created_at": "2024-03-01T00:00:00Z"}
        for movie_id in ids
    ]
    write_declared(
        with_declared_types(create_df(spark, UNTYPED_MOVIE, rows)),
        f"{tmp_path}/declared",
    )
    assert [load("declared") for _ in range(2)] == [
        {"rows": 4, "doubtful_ids": 1},
        {"rows": 0, "doubtful_ids": 1},
    ]

    utc_timestamp = lit(datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC))
    current_df = create_df(
        spark, MOVIE, [{"id": 2**53 + 1, "cast_list": cast("Ann")}]
    ).withColumn("created_at", utc_timestamp)
    current_df.write.parquet(f"{tmp_path}/current")
    assert load("current") == {"rows": 1, "doubtful_ids": 0}
    expected = [
        (movie_id, cast("Ann"), start_of_day(DAY_1))
        for movie_id in (7, 2**53, 2**53 + 1, None, None)
    ]
    assert_same_rows(
        spark.table(f"{database}.imported").select("id", "cast_list", "created_at"),
        expected,
    )
    Lake(spark, f"{tmp_path}/own").load_lines(
        create_df(spark, EXPORT_LINE, [{"body": '{"id": 1}'}, {"body": "[]"}])
    )
    assert load("own") == {"rows": 1, "doubtful_ids": 0}
    with pytest.raises(MissingInputError):
        load("missing")


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_export_preserves_all_fields_of_new_entries(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    seen_ids = {
        movie_id
        for (movie_id,) in fetch_sql_rows("SELECT id FROM stored_movies", data_dir)
    }
    expected = {}
    valid_pages_sql = "SELECT body FROM service_pages WHERE page BETWEEN 1 AND 24 AND http_status IS NOT NULL ORDER BY answer_id"
    for (body,) in fetch_sql_rows(valid_pages_sql, data_dir):
        try:
            payload = json.loads(body or "")
        except ValueError:
            continue
        entries = (
            payload.get("results")
            if isinstance(payload, dict) and payload.get("success") is not False
            else None
        )
        for entry in entries if isinstance(entries, list) else []:
            movie_id = entry.get("id") if isinstance(entry, dict) else None
            if (
                type(movie_id) is int
                and -(2**63) <= movie_id < 2**63
                and movie_id not in seen_ids
            ):
                seen_ids.add(movie_id)
                for key in entry.keys() - {
                    "cast",
                    "crew",
                    "created_at",
                    "release_date",
                }:
                    json_type = JSON_TYPES.get(type(entry[key]), "number")
                    expected[movie_id, key] = (
                        json_type,
                        entry[key] if json_type == "string" else None,
                        entry[key],
                    )
    actual = collect_sorted_rows(keep_unknown_fields(spark, data_dir))
    assert {
        (movie_id, key): (json_type, text, json.loads(value))
        for movie_id, key, json_type, text, value in actual
    } == expected
    assert len(actual) == len(expected) > 0


def test_raw_entries_are_ingested_once_and_mistyped_fields_are_published_as_null(
    spark, tmp_path, database
):
    body = json.dumps(
        {
            "results": [
                {
                    "vote_count": "n/a",
                    "genre_ids": {"a": [1]},
                    "id": 5,
                    "title": "Hit",
                    "new": 1,
                }
            ]
        }
    )
    responses_df = create_df(
        spark,
        RAW_PAGE_RESPONSE,
        [{"answer_id": 1, "run_date": DAY_1, "page": 1, "body": body}],
    )
    catalogue = Catalogue(spark, str(tmp_path), database)
    assert [
        harvest_raw_entries(catalogue.store, responses_df)["rows"] for _ in range(2)
    ] == [1, 0]
    republish(catalogue)
    published_df = catalogue.warehouse.read().select(
        "id", "title", "vote_count", "genre_ids", "created_at"
    )
    assert_same_rows(published_df, [(5, "Hit", None, None, start_of_day(DAY_1))])


@pytest.mark.parametrize("stops_at", ["actors", "store"])
def test_interrupted_withdrawal_can_be_retried_and_blocks_reingestion(
    spark, tmp_path, database, monkeypatch, stops_at
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    movies = [
        {"id": 1, "title": "Twin", "cast_list": cast("Ann", "Bo")},
        {"id": 1, "title": "Gone", "cast_list": cast("Ann")},
        {"id": None, "title": "Twin", "cast_list": cast("Ann")},
    ]
    initial_catalogue = Catalogue(spark, str(tmp_path), database)
    initial_catalogue.store.append(create_df(spark, DOCUMENT, movies))
    initial_catalogue.warehouse.publish(create_df(spark, MOVIE, movies))
    initial_catalogue.graph.merge(
        create_edges_df(spark, [("Ann", "Twin"), ("Bo", "Twin"), ("Ann", "Gone")])
    )
    monkeypatch.setattr(
        (
            initial_catalogue.store
            if stops_at == "store"
            else initial_catalogue.graph.actors
        ),
        "commit",
        raise_interrupt,
    )
    with pytest.raises(KeyboardInterrupt):
        withdraw(initial_catalogue, spark.range(1, 2))

    catalogue = Catalogue(spark, str(tmp_path), database)
    withdraw(catalogue, spark.range(1, 2))
    assert withdraw(catalogue, spark.range(1, 2)).isEmpty()
    pages_df = create_df(spark, FEED_PAGE, [page(1, 1, [1])])
    assert harvest(catalogue.store, Landed(pages_df, pages_df))["rows"] == 0
    assert (
        collect_column_values(catalogue.store.read(), "id")
        == collect_column_values(catalogue.warehouse.read(), "id")
        == [None]
    )
    graph_rows = [
        collect_sorted_rows(table.read())
        for table in (
            catalogue.graph.actors,
            catalogue.graph.movies,
            catalogue.graph.edges,
        )
    ]
    assert graph_rows == [[("Ann",)], [("Twin",)], [("Ann", "Twin")]]
