"""Tests for approximate reports, incremental reports, and the output of auxiliary warehouse jobs."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import year

from reelmill.analytics import queries, sql
from reelmill.analytics.history import AttributeHistory
from reelmill.analytics.sketches import ActorSketchStore
from reelmill.plans.declared_types import with_declared_types, write_declared
from reelmill.plans.metrics_refresh import refresh_metrics
from reelmill.quality.warehouse_audits import INVALID_MOVIE, validate_movies
from reelmill.schemas import FEED_PAGE, MOVIE
from reelmill.sources.generations import latest_generation_path
from reelmill.sources.tables import read_table
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.warehouse import Warehouse
from reelmill.sql_fragments import WAREHOUSE_CAST_CTE
from tests.builders import DAY_1, cast, create_df, start_of_day, page
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    collect_column_values,
)

DISTINCT_ACTORS_SQL = f"""
WITH {WAREHOUSE_CAST_CTE}
SELECT original_language, year(release_date) AS release_year, count(DISTINCT actor) FROM warehouse_cast
WHERE actor IS NOT NULL AND original_language IS NOT NULL AND release_date IS NOT NULL
GROUP BY ROLLUP (original_language, release_year)
"""

LISTED_POPULARITY_SQL = """
SELECT run_date, entry.original_language, entry.popularity
FROM (SELECT run_date, unnest(results) AS entry FROM (SELECT DISTINCT ON (fetch_id) * FROM feed_pages)
      WHERE success IS NOT FALSE)
WHERE isfinite(entry.popularity) ORDER BY 3
"""


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_actor_counts_are_exact_below_sketch_capacity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.approx_actors_by_language_year(spark, data_dir),
        fetch_sql_rows(DISTINCT_ACTORS_SQL, data_dir),
    )


def test_overlapping_loads_do_not_double_count_actors(spark, tmp_path):
    for start_id in (0, 30_000):
        movies_df = spark.range(start_id, start_id + 70_000).selectExpr(
            "'en' AS original_language",
            "make_timestamp_ntz(2000 + int(id % 2), 1, 1, 0, 0, 0) AS release_date",
            "array(named_struct('original_name', string(id))) AS cast_list",
        )
        ActorSketchStore(spark, str(tmp_path)).add(movies_df)
    estimates = collect_column_values(
        ActorSketchStore(spark, str(tmp_path)).estimates(), "actors"
    )
    assert estimates == pytest.approx([50_000, 50_000, 100_000, 100_000], rel=0.04)


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for day, language, popularity in fetch_sql_rows(LISTED_POPULARITY_SQL, data_dir):
        groups[day, language].append(popularity)
    estimates = collect_sorted_rows(
        queries.approx_popularity_quantiles(spark, data_dir)
    )
    assert {
        (day, language): entry_count for day, language, entry_count, *_ in estimates
    } == {group: len(values) for group, values in groups.items()}
    for day, language, entry_count, *quantiles in estimates:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(groups[day, language], 1)
                if value == quantile
            ]
            assert any(
                math.isclose(
                    rank, probability * entry_count, abs_tol=0.005 * entry_count + 1
                )
                for rank in ranks
            )


def test_history_from_out_of_order_batches_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    pages_df = read_table(spark, odd_dir, "feed_pages")
    for batch_df in (
        pages_df.filter("fetch_id % 2 = 0"),
        pages_df.filter("fetch_id % 2 = 1 OR fetch_id < 20"),
    ):
        AttributeHistory(spark, str(tmp_path)).add(batch_df)
    assert_matches_sql(
        AttributeHistory(spark, str(tmp_path)).versions.read(),
        sql.MOVIE_ATTRIBUTE_HISTORY,
        odd_dir,
    )


def test_validation_separates_invalid_rows_and_counts_violations(spark, tmp_path):
    valid_fields = {"title": "", "created_at": start_of_day(DAY_1)}
    movies_df = create_df(
        spark,
        MOVIE,
        [
            valid_fields | {"id": 1},
            valid_fields | {"id": 2},
            valid_fields | {"id": 2},
            {"cast_list": cast(None)},
        ],
    )
    valid_table = VersionedTable(spark, str(tmp_path / "clean"), MOVIE)
    violation_counts = validate_movies(
        movies_df,
        valid_table,
        VersionedTable(spark, str(tmp_path / "faulty"), INVALID_MOVIE),
    )
    assert violation_counts == {
        "null_id": 1,
        "repeated_id": 2,
        "null_title": 1,
        "null_created_at": 1,
        "unnamed_cast": 1,
    }
    assert collect_column_values(valid_table.read(), "id") == [1]


def test_refresh_metrics_inserts_typed_rows_and_is_idempotent(
    spark, tmp_path, database
):
    warehouse = Warehouse(spark, str(tmp_path), database)
    warehouse.publish(
        create_df(
            spark,
            MOVIE,
            [{"id": 1, "title": "Kept", "vote_count": 4, "cast_list": cast("Ann")}],
        )
    )
    for _ in range(2):
        refresh_metrics(
            warehouse.read(),
            create_df(spark, FEED_PAGE, [page(1, 1, [1, 2])] * 2),
            warehouse,
        )
    merged_df = warehouse.read().select(
        "id", "title", "vote_count", "cast_list", "created_at", year("release_date")
    )
    inserted_row = (2, "Movie 2", None, None, start_of_day(DAY_1), 2020)
    assert_same_rows(merged_df, [(1, "Kept", 4, cast("Ann"), None, None), inserted_row])


def test_declared_schema_sorts_columns_and_stores_numbers_as_doubles(
    spark, odd_dir, tmp_path
):
    write_declared(
        with_declared_types(read_table(spark, odd_dir, "lake_movies")), str(tmp_path)
    )
    dtypes = dict(
        spark.read.parquet(latest_generation_path(spark, str(tmp_path))).dtypes
    )
    assert (
        list(dtypes) == sorted(dtypes)
        and len(dtypes) == 18
        and {"cast", "crew"} < dtypes.keys()
    )
    assert (dtypes["id"], dtypes["vote_count"], dtypes["genre_ids"]) == (
        "double",
        "double",
        "array<double>",
    )
