"""Test that streaming jobs match batch results when rows arrive out of order across batches, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit

from reelmill import commands
from reelmill.schemas import ACTOR_ROW, LONG, build_struct
from reelmill.sources.csv_files import write_csv
from reelmill.sources.graph_store import GraphStore
from reelmill.sources.lake import Lake
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming import sql
from reelmill.streaming.harvest import LatestCreditsJob, NewMoviesJob
from reelmill.streaming.ingest import GraphMergeJob
from reelmill.streaming.job import StreamJob, UpsertTable
from reelmill.streaming.matching import CreditMatchJob
from reelmill.streaming.monitoring import DailyTopMoviesJob, FetchHealthJob
from tests.builders import DAY_1, DAY_2, DAY_3, create_df, page, write_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    collect_column_values,
)
from tests.odd_tables import make_edge_case_tables


def run_with_restart(
    spark, landing_dir: Path, make_job, *table_names: str
) -> StreamJob:
    """Process half the rows and fail between the write and the checkpoint commit, then add the rest and restart."""

    def prepare_input_streams(offset: int) -> list:
        for name in table_names:
            write_table(landing_dir, name, make_edge_case_tables()[name][offset::2])
        return [
            stream_table(spark, str(landing_dir), name, files_per_batch=1)
            for name in table_names
        ]

    failing_job = make_job()
    write_batch = failing_job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    failing_job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_job.start(*prepare_input_streams(0)).awaitTermination()
    make_job().start(*prepare_input_streams(1)).awaitTermination()
    return make_job()


def count_sql_rows(data_dir: str, from_clause: str) -> int:
    return fetch_sql_rows(f"SELECT count(*) FROM {from_clause}", data_dir)[0][0]


def test_new_movies(spark, odd_dir, tmp_path):
    stored_df = read_table(spark, odd_dir, "stored_movies")
    job = run_with_restart(
        spark,
        tmp_path,
        lambda: NewMoviesJob(spark, f"{tmp_path}/job", stored_df),
        "feed_pages",
    )
    assert_matches_sql(
        job.read().select("id", "title", "fetch_id", "run_date"),
        sql.STREAM_NEW_MOVIES,
        odd_dir,
    )


def test_latest_credits(spark, odd_dir, tmp_path):
    job = run_with_restart(
        spark,
        tmp_path,
        lambda: LatestCreditsJob(spark, f"{tmp_path}/job"),
        "credit_responses",
    )
    expected = fetch_sql_rows(
        f"SELECT movie_id, fetch_id, cast_size FROM ({sql.STREAM_LATEST_CREDITS})",
        odd_dir,
    )
    assert_same_rows(
        job.read().select("movie_id", "fetch_id", array_size("cast_list")), expected
    )
    assert job.errors.read().count() == count_sql_rows(
        odd_dir, "credit_responses WHERE id IS NULL"
    )


def test_graph_merge(spark, odd_dir, tmp_path):
    def make_job():
        return GraphMergeJob(GraphStore(spark, f"{tmp_path}/graph").start_from(odd_dir))

    job = run_with_restart(spark, tmp_path, make_job, "cast_rows")
    assert_matches_sql(job.read(), sql.STREAM_GRAPH_MERGE, odd_dir)
    assert job.graph.quarantine.read().count() == count_sql_rows(
        odd_dir, "cast_rows WHERE actor IS NULL OR title IS NULL"
    )
    assert collect_column_values(job.graph.actors.read(), "name").count("New Face") == 1


def test_listings_join_responses_across_batches(spark, odd_dir, tmp_path):
    table_names = ("feed_pages", "credit_responses")
    job = run_with_restart(
        spark, tmp_path, lambda: CreditMatchJob(spark, f"{tmp_path}/job"), *table_names
    )
    assert_matches_sql(job.read(), sql.STREAM_LISTING_CREDIT_MATCH, odd_dir)


def test_fetch_health(spark, odd_dir, tmp_path):
    job = run_with_restart(
        spark, tmp_path, lambda: FetchHealthJob(spark, f"{tmp_path}/job"), "feed_pages"
    )
    assert_matches_sql(job.read(), sql.STREAM_FETCH_HEALTH, odd_dir)


def test_daily_top_movies(spark, odd_dir, tmp_path):
    job = run_with_restart(
        spark,
        tmp_path,
        lambda: DailyTopMoviesJob(spark, f"{tmp_path}/job"),
        "feed_pages",
    )
    assert_matches_sql(job.read(), sql.STREAM_DAILY_TOP_MOVIES, odd_dir)


def test_each_export_line_is_ingested_once_across_restarts(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for file_number in (1, 2):
        # The last line of each file is intentionally truncated.
        (export_dir / f"{file_number}.json").write_text(
            f'{{"id": 7}}\n{{"id": {file_number}}}\n{{"id"'
        )
        commands.stream(
            spark,
            "export",
            str(tmp_path),
            str(export_dir),
            interval=None,
            files_per_batch=1,
        )
    lake = Lake(spark, f"{tmp_path}/streams/export")
    assert collect_column_values(lake.movies(), "id") == [1, 2, 7, 7]
    assert collect_column_values(lake.quarantine(), "source_file") == [
        "1.json",
        "2.json",
    ]


def test_graph_stream_ingests_each_actor_csv_once_across_restarts(spark, tmp_path):
    for rows in ([("Ann", 'a "b",\nc'), (None, "Lost")], [("Ann", ""), ("Bo", "")]):
        input_df = create_df(
            spark,
            ACTOR_ROW,
            [{"actor": actor, "title": title} for actor, title in rows],
        )
        write_csv(input_df, f"{tmp_path}/in")
        commands.stream(
            spark,
            "graph",
            str(tmp_path),
            f"{tmp_path}/in",
            interval=None,
            files_per_batch=None,
        )
    job = GraphMergeJob(GraphStore(spark, f"{tmp_path}/graph"))
    edges_df = (
        job.read().filter("first_delivered = last_delivered").select("actor", "title")
    )
    assert_same_rows(edges_df, [("Ann", 'a "b",\nc'), ("Ann", ""), ("Bo", "")])
    assert collect_column_values(job.graph.quarantine.read(), "title") == ["Lost"]


@pytest.mark.parametrize(
    "kind, log", [(FetchHealthJob, "requests"), (CreditMatchJob, "events")]
)
def test_batch_reads_only_affected_hourly_partitions(spark, tmp_path, kind, log):
    def run_job(*pages: dict) -> StreamJob:
        write_table(tmp_path, "feed_pages", list(pages))
        streams = [
            stream_table(spark, str(tmp_path), name)
            for name in ("feed_pages", "credit_responses")
        ]
        job = kind(spark, f"{tmp_path}/job")
        job.start(*streams[: 1 if kind is FetchHealthJob else 2]).awaitTermination()
        return job

    write_table(tmp_path, "credit_responses", [])
    table = getattr(
        run_job(*(page(day.day, 1, [1], day) for day in (DAY_1, DAY_2, DAY_3))), log
    )
    for part_file in Path(table.location_of(table.folders[1])).glob("*.parquet"):
        part_file.write_text(
            "The middle day's hour is spoilt on purpose, so reading it would fail."
        )
    assert run_job(page(4, 2, [1], DAY_1), page(5, 2, [1], DAY_3)).read().count() == (
        3 if kind is FetchHealthJob else 5
    )


def test_upsert_table_compacts_folders_without_losing_rows(spark, tmp_path):
    def get_max_value_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    table = UpsertTable(
        spark,
        str(tmp_path),
        build_struct(id=LONG, value=LONG),
        get_max_value_per_id,
        max_folders=3,
    )
    for batch_id in range(7):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("value", lit(batch_id)),
            batch_id,
        )
        assert len(table.table.folders) <= 3
    assert_same_rows(table.read(), [(key, min(key, 6)) for key in range(8)])
