"""Tests for scans and shuffles in physical plans, which cannot be verified from query results alone."""

import datetime
import re

import pytest

from reelmill.analytics.queries import top_rated_by_language, trending_streaks
from reelmill.operators.credits import attach_credits
from reelmill.operators.joins import find_new_keys
from reelmill.plans.actor_export import build_actor_rows
from reelmill.plans.harvest import Landed, select_new_entries, harvest
from reelmill.plans.layout import movies_created_on, write_partitioned_movies
from reelmill.quality.queries import export_schema_profile, stage_reconciliation
from reelmill.sources.tables import read_table
from reelmill.sources.trial import create_temp_store
from tests.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


def test_build_actor_rows_prunes_columns_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(build_actor_rows(read_table(spark, sample_dir, "warehouse_movies")))
    assert "cast_list:array<struct<original_name:string>>" in extract_read_schemas(plan)
    assert "overview" not in extract_read_schemas(plan)
    assert plan.count("hashpartitioning") == 1 and "partial_min_by" in plan


def test_trending_streaks_reads_only_entry_ids(spark, sample_dir, plan_of):
    assert "results:array<struct<id:bigint>>" in extract_read_schemas(
        plan_of(trending_streaks(spark, sample_dir))
    )


def test_select_new_entries_reads_only_store_and_entry_ids(spark, sample_dir, plan_of):
    plan = plan_of(
        select_new_entries(
            create_temp_store(spark, sample_dir),
            Landed.read(spark, sample_dir).page_ids,
        )
    )
    assert (
        "ReadSchema: struct<id:bigint>" in plan
        and "results:array<struct<id:bigint>>" in extract_read_schemas(plan)
    )
    assert "LessThan(page,25)" in plan and "SinglePartition" not in plan


def test_attach_credits_prunes_columns_and_filters_before_aggregating(
    spark, sample_dir, plan_of, at_scale
):
    responses_df = Landed.read(spark, sample_dir).responses
    plan = plan_of(
        attach_credits(responses_df.selectExpr("max(id) AS id"), responses_df)
    )
    assert (
        "cast_list:array<struct<known_for_department:string,original_name:string>>"
        in extract_read_schemas(plan)
    )
    assert (
        "person_id" not in extract_read_schemas(plan)
        and "GreaterThanOrEqual(fetch_id" in plan
    )
    assert plan.index("Join type: LeftSemi") < plan.index("partial_max_by")


def test_read_slices_scans_only_the_requested_day(spark, sample_dir):
    store = create_temp_store(spark, sample_dir)
    harvest(store, Landed.read(spark, sample_dir, credits=False))
    (last_day,) = store.read_since(1).selectExpr("max(created_at_text)").first()
    documents_df = store.read_slices([last_day])
    rows_returned = len(documents_df.collect())
    scans = documents_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_scanned = sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )
    assert (
        0
        < rows_scanned
        == rows_returned
        == store.read().filter(f"created_at_text = '{last_day}'").count()
    )


def test_find_new_keys_filters_stored_edges_with_broadcast_semi_join(
    spark, sample_dir, plan_of, at_scale
):
    batch_df = read_table(spark, sample_dir, "cast_rows").select("actor", "title")
    plan = plan_of(find_new_keys(batch_df, read_table(spark, sample_dir, "acted_in")))
    assert "BroadcastHashJoin LeftSemi" in plan and plan.count("hashpartitioning") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(top_rated_by_language(spark, sample_dir)),
    )


@pytest.mark.parametrize("query", [export_schema_profile, stage_reconciliation])
def test_export_lines_are_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("parseJson") == 1


@pytest.mark.parametrize("daily_folders", [False, True])
def test_lookup_by_day_and_type_prunes_partitions_and_pushes_down_filters(
    spark, odd_dir, tmp_path, plan_of, daily_folders
):
    write_partitioned_movies(
        read_table(spark, odd_dir, "warehouse_movies"), str(tmp_path), daily_folders
    )
    result_df = movies_created_on(
        spark, str(tmp_path), datetime.date(2023, 6, 4), "movie"
    ).select("id")
    plan = plan_of(result_df)
    assert re.search(r"PartitionFilters: \[period", plan)
    assert (
        "EqualTo(created_day,2023-06-04)" in plan
        and "EqualTo(media_type,movie)" in plan
    )
    expected_sql = "SELECT id FROM warehouse_movies WHERE created_at::DATE = '2023-06-04' AND media_type = 'movie'"
    assert_same_rows(result_df, fetch_sql_rows(expected_sql, odd_dir))
