"""Tests for the jobs that modify the document store."""

import random
from itertools import pairwise

import pytest

from reelmill.plans.catch_up import LEDGER_SCHEMA, catch_up
from reelmill.plans.date_typing import BadDateError, type_dates_of_runs
from reelmill.plans.harvest import Landed, harvest
from reelmill.plans.id_screen import IdFingerprintIndex
from reelmill.plans.queries import harvest_new_movies, stored_id_screen
from reelmill.plans.store_upkeep import (
    REMOVED_DOCUMENT,
    backfill_credits,
    compact_store,
)
from reelmill.quality.queries import store_readiness_by_day
from reelmill.schemas import CREDIT_RESPONSE, DOCUMENT, FEED_PAGE
from reelmill.sources import files
from reelmill.sources.document_store import DocumentStore
from reelmill.sources.trial import create_temp_store
from reelmill.sources.versioned import VersionedTable
from reelmill.sql_fragments import LISTINGS
from tests.builders import (
    DAY_1,
    DAY_2,
    cast,
    create_df,
    start_of_day,
    page,
    response,
    write_table,
)
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    collect_column_values,
)
from tests.traffic import traffic


@pytest.fixture
def store_of(spark, tmp_path):
    def make_store(*documents: dict, name: str = "store") -> DocumentStore:
        store = DocumentStore(spark, str(tmp_path / name))
        store.append(
            create_df(
                spark,
                DOCUMENT,
                [{"doc_id": doc_id} | row for doc_id, row in enumerate(documents, 1)],
            )
        )
        return store

    return make_store


def test_harvest_adds_new_movies_until_first_failed_page(spark, store_of):
    store = store_of({"id": 1}, {"id": None})
    retried_pages = [page(2, 2, None), page(3, 2, [3, 2])]
    pages_df = create_df(
        spark,
        FEED_PAGE,
        [page(1, 1, [1, 2, None]), *retried_pages, page(4, 3, None), page(5, 4, [4])],
    )
    responses_df = create_df(
        spark, CREDIT_RESPONSE, [response(11, 2, "Bo"), response(10, 2, "Ann")]
    )

    assert harvest(store, Landed(pages_df, pages_df, responses_df)) == {
        "rows": 2,
        "without_credits": 1,
    }
    added_df = store.read_since(1).select(
        "doc_id", "id", "created_at_text", "cast_list", "crew_list"
    )
    assert_same_rows(
        added_df,
        [(3, 2, "2024-03-01", cast("Bo"), None), (4, 3, "2024-03-01", None, None)],
    )

    version_before = store.version
    assert harvest(store, Landed(pages_df, pages_df, responses_df))["rows"] == 0
    assert store.version == version_before


def test_harvest_shuffles_only_pages_and_credits_of_new_movies(
    spark_that_shuffles, tmp_path
):
    # Use random titles and names so the data compresses poorly.
    text_by_id = {key: random.Random(key).randbytes(2_000).hex() for key in range(400)}
    pages = [
        page(key, 1, [])
        | {"feed_id": key, "results": [{"id": key, "title": text_by_id[key]}]}
        for key in text_by_id
    ]
    write_table(tmp_path, "feed_pages", pages)
    write_table(
        tmp_path,
        "credit_responses",
        [response(key, key, text_by_id[key]) for key in text_by_id],
    )
    write_table(
        tmp_path,
        "stored_movies",
        [{"doc_id": key, "id": key} for key in text_by_id if key % 50],
    )

    conf_before = spark_that_shuffles.conf.getAll
    with traffic(spark_that_shuffles) as metrics:
        added_df = harvest_new_movies(spark_that_shuffles, str(tmp_path)).select(
            "id", "title", "cast_names"
        )
    assert_same_rows(
        added_df, [(key, text_by_id[key], text_by_id[key]) for key in range(0, 400, 50)]
    )
    assert metrics.bytes < sum(map(len, text_by_id.values())) / 2
    assert spark_that_shuffles.conf.getAll == conf_before


def test_harvest_with_shuffle_handles_null_ids_duplicates_and_empty_pages(
    spark_that_shuffles, tmp_path
):
    feed_page = page(1, 1, []) | {
        "results": [
            None,
            {"id": None, "title": "Nameless"},
            {"id": 2},
            {"id": 2},
            {"id": 1},
        ]
    }
    write_table(
        tmp_path, "feed_pages", [feed_page, feed_page, page(2, 2, []), page(3, 3, [3])]
    )
    write_table(
        tmp_path,
        "credit_responses",
        [response(4, 2, "Old"), *[response(5, 2, "Ann", None)] * 2],
    )
    write_table(tmp_path, "stored_movies", [{"doc_id": 7, "id": 1}])
    store = create_temp_store(spark_that_shuffles, str(tmp_path))
    landed = Landed.read(spark_that_shuffles, str(tmp_path))

    assert harvest(store, landed) == {"rows": 3, "without_credits": 2}
    expected = [
        (8, None, "Nameless", None),
        (9, 2, None, cast("Ann", None)),
        (10, 3, "Movie 3", None),
    ]
    assert_same_rows(
        store.read_since(1).select("doc_id", "id", "title", "cast_list"), expected
    )
    assert harvest(store, landed) == {"rows": 0, "without_credits": 0}


def test_doc_ids_are_independent_of_partitioning(spark, spark_at_scale, sample_dir):
    results = []
    for session in (spark, spark_at_scale):
        harvest(
            store := create_temp_store(session, sample_dir),
            Landed.read(session, sample_dir, credits=False),
        )
        results.append(collect_sorted_rows(store.read().select("doc_id", "id")))
    assert results[0] == results[1]


def test_update_after_compaction_rewrites_only_affected_date_partition(
    spark, store_of, tmp_path
):
    def list_partition_files(day) -> list[str]:
        return store.read_slices([day.isoformat()]).inputFiles()

    movie_dates = ((1, DAY_1), (2, DAY_2), (2, DAY_2))
    store = store_of(
        *(
            {"id": movie_id, "created_at_text": day.isoformat()}
            for movie_id, day in movie_dates
        )
    )
    assert (
        compact_store(
            store, VersionedTable(spark, str(tmp_path / "removed"), REMOVED_DOCUMENT)
        )
        == 1
    )
    day_1_files = list_partition_files(DAY_1)
    day_2_files = list_partition_files(DAY_2)
    type_dates_of_runs(store, [DAY_1])
    backfill_credits(store, create_df(spark, CREDIT_RESPONSE, [response(1, 1, "Ann")]))
    assert (
        list_partition_files(DAY_1) != day_1_files
        and list_partition_files(DAY_2) == day_2_files
    )
    assert collect_column_values(
        spark.read.parquet(*list_partition_files(DAY_1)), "id"
    ) == [1]
    assert not any(
        folder in path
        for folder in store.unused_folders()
        for path in store.read().inputFiles()
    )


def test_updating_or_deleting_seed_data_writes_only_affected_date_partition(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "stored_movies",
        [{"id": day.day, "created_at_text": str(day)} for day in (DAY_1, DAY_2)],
    )
    store = create_temp_store(spark, str(tmp_path))
    type_dates_of_runs(store, [DAY_1])
    assert collect_column_values(store.read_since(1), "id") == [1]
    assert (
        store.read_slices([str(DAY_1)]).inputFiles() == store.read_since(1).inputFiles()
    )
    assert_same_rows(
        store.read().select("id", "created_at"), [(1, start_of_day(DAY_1)), (2, None)]
    )

    store.update(lambda df: df.filter("id = 2"), lambda df: df.filter("id != 2"))
    assert collect_column_values(DocumentStore(spark, store.path).read(), "id") == [1]


@pytest.mark.parametrize(
    "creation", [{"created_at": start_of_day(DAY_1)}, {"created_at_text": str(DAY_1)}]
)
def test_date_parsing_preserves_seed_and_undated_documents(spark, tmp_path, creation):
    write_table(
        tmp_path,
        "stored_movies",
        [{"id": 1} | creation, {"id": 1} | creation, {"id": None}],
    )
    store = create_temp_store(spark, str(tmp_path))
    store.append(create_df(spark, DOCUMENT, [{"id": 2, "created_at_text": str(DAY_1)}]))
    type_dates_of_runs(store, [DAY_1])
    parsed_rows = [(movie_id, start_of_day(DAY_1)) for movie_id in (1, 1, 2)]
    assert_same_rows(
        store.read().select("id", "created_at"), [*parsed_rows, (None, None)]
    )
    assert type_dates_of_runs(store, [DAY_1])["due"] == 0


def test_single_batch_catch_up_matches_daily_runs(spark, store_of, tmp_path):
    daily_pages = [
        [page(1, 1, [1, 2, 2])],
        [page(2, 1, [2, 3], DAY_2), page(3, 2, [], DAY_2)],
    ]
    for name, batches in {
        "at_once": [daily_pages[0] + daily_pages[1]],
        "by_date": [*daily_pages, daily_pages[0]],
    }.items():
        store = store_of({"id": 1}, name=name)
        ledger = VersionedTable(spark, f"{tmp_path}/{name}_ledger", LEDGER_SCHEMA)
        for pages_df in (create_df(spark, FEED_PAGE, batch) for batch in batches):
            catch_up(store, ledger, Landed(pages_df, pages_df))
        assert_same_rows(
            ledger.read(), [(DAY_1, 1, 1, 3, 2, 1, 2), (DAY_2, 1, 2, 2, 2, 1, 3)]
        )


def test_strict_date_parsing_fails_before_writing_and_lenient_parsing_is_idempotent(
    store_of,
):
    store = store_of(
        {"created_at_text": "2024-03-01", "release_date_text": "2024-02-30"},
        {"created_at_text": "2024-03-02"},
    )
    with pytest.raises(BadDateError):
        type_dates_of_runs(store, [DAY_1], strict=True)
    assert store.version == 1

    assert type_dates_of_runs(store, [DAY_1]) == {"due": 1, "bad_release": 1}
    assert type_dates_of_runs(store, [DAY_1], strict=True) == {
        "due": 0,
        "bad_release": 0,
    }
    assert store.version == 2
    dates_df = store.read().select(
        "created_at", "created_at_text", "release_date", "release_date_text"
    )
    assert_same_rows(
        dates_df,
        [
            (start_of_day(DAY_1), None, None, "2024-02-30"),
            (None, "2024-03-02", None, None),
        ],
    )


def test_compaction_archives_duplicates_and_is_idempotent(spark, store_of, tmp_path):
    store = store_of(
        {"id": 5, "title": "first"},
        {"id": 5, "title": "second"},
        {"id": None},
        {"id": None},
    )
    removed_table = VersionedTable(spark, str(tmp_path / "removed"), REMOVED_DOCUMENT)
    assert [compact_store(store, removed_table) for _ in range(2)] == [1, 0]
    assert collect_column_values(store.read(), "doc_id") == [1, 3, 4]
    assert_same_rows(
        removed_table.read().select("doc_id", "title", "kept_doc_id"),
        [(2, "second", 1)],
    )


def test_backfill_fills_only_missing_credits(spark, store_of):
    store = store_of({"id": 1, "cast_list": []}, {"id": 2, "cast_list": cast("Old")})
    responses_df = create_df(
        spark, CREDIT_RESPONSE, [response(1, 1, "Ann", "Bo"), response(2, 2, "New")]
    )
    assert_same_rows(backfill_credits(store, responses_df), [(1, 1, 2, 0)])
    assert backfill_credits(store, responses_df).isEmpty()
    assert_same_rows(
        store.read().select("id", "cast_list"),
        [(1, cast("Ann", "Bo")), (2, cast("Old"))],
    )


def test_readiness_reports_empty_when_store_is_missing(spark, tmp_path):
    write_table(tmp_path, "feed_pages", [page(1, 1, [1])])
    assert_same_rows(
        store_readiness_by_day(spark, str(tmp_path)), [(DAY_1, 0, 0, "empty")]
    )


def test_id_index_is_compact_and_has_no_false_negatives_after_append(spark, tmp_path):
    IdFingerprintIndex(spark, str(tmp_path)).add(spark.range(20_000))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        <= 4 * 20_000 + 4_096
    )

    index = IdFingerprintIndex(spark, str(tmp_path))
    index.add(spark.range(20_000, 40_000))
    candidate_ids = collect_column_values(
        index.screen(spark.range(80_000)).filter("maybe_stored"), "id"
    )
    assert candidate_ids[:40_000] == list(range(40_000))
    assert len(candidate_ids) < 40_000 * 1.002


def test_id_index_meets_size_and_error_bounds_from_zero_to_one_million_ids(
    spark, tmp_path
):
    index = IdFingerprintIndex(spark, str(tmp_path))
    for start, end in pairwise([0, 0, 1, 200, 5_000, 300_000, 301_000, 1_000_000]):
        index.add(spark.range(start, end))
        folder_sizes = [
            files.total_bytes(spark, index.table.location_of(folder))
            for folder in index.table.folders
        ]
        assert sum(folder_sizes) <= 4 * end + 4_096
    candidates_df = (
        index.screen(spark.range(1_100_000))
        .filter("maybe_stored")
        .selectExpr("id < 1000000 AS stored")
    )
    counts = dict(candidates_df.groupBy("stored").count().collect())
    assert counts[True] == 1_000_000 and counts.get(False, 0) < 100_000 * 0.002


def test_id_screen_distinguishes_stored_from_new_ids_on_edge_cases(spark, odd_dir):
    reference_sql = f"WITH {LISTINGS} SELECT DISTINCT id, EXISTS (FROM stored_movies WHERE id = listings.id) FROM listings"
    assert collect_sorted_rows(stored_id_screen(spark, odd_dir)) == sorted(
        fetch_sql_rows(reference_sql, odd_dir)
    )
