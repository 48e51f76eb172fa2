"""End-to-end tests for the daily job, starting from an empty directory, and the CLI commands that use its output."""

import json

import pytest

from reelmill.cli import main
from reelmill.plans.actor_export import read_own_actor_csv
from reelmill.plans.daily import DailyJob
from reelmill.plans.queries import daily_catalog_run
from reelmill.plans.republish import RowCountError
from reelmill.sources import lake
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.export import read_own_export
from reelmill.sources.generations import latest_generation_path
from reelmill.sources.readiness import MissingInputError
from tests.builders import DAY_1, DAY_2, start_of_day, page, response, write_table
from tests.compare import assert_same_rows, collect_column_values
from tests.traffic import traffic


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    write_table(
        landing_dir, "feed_pages", [page(1, 1, [1, 2]), page(2, 1, [2, 3], DAY_2)]
    )
    write_table(
        landing_dir,
        "credit_responses",
        [response(1, 1, "Ann", "Bo"), response(2, 3, "Ann")],
    )
    return str(landing_dir)


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_command(*args: str):
        main([*args, "--root", str(tmp_path / "root")])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_daily_job_resumes_from_interrupted_stage(
    spark, landing, tmp_path, database, monkeypatch
):
    def make_job() -> DailyJob:
        return DailyJob(spark, landing, str(tmp_path / "root"), database)

    def raise_interrupt(_):
        raise KeyboardInterrupt

    assert list(make_job().run([DAY_1])) == [
        "harvest",
        "type_dates",
        "export",
        "lake",
        "warehouse",
        "actor_csv",
    ]
    assert make_job().run([DAY_1]) == {}

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyJob, "publish", raise_interrupt)
        make_job().run([DAY_2])
    assert collect_column_values(make_job().warehouse.read(), "id") == [1, 2]

    assert list(make_job().run([DAY_2])) == ["warehouse", "actor_csv"]
    expected_created_at = [
        (1, start_of_day(DAY_1)),
        (2, start_of_day(DAY_1)),
        (3, start_of_day(DAY_2)),
    ]
    assert_same_rows(
        make_job().warehouse.read().select("id", "created_at"), expected_created_at
    )
    actors_df = read_own_actor_csv(spark, make_job().csv_path).select("id", "actor")
    assert_same_rows(actors_df, [(1, "Ann"), (1, "Bo"), (3, "Ann")])


def test_daily_job_detects_changed_landing_data_and_overwritten_warehouse(
    spark, command, tmp_path, database
):
    landing_dir = tmp_path / "landing"
    external_export_path = tmp_path / "foreign.json"
    write_table(landing_dir, "credit_responses", [response(1, 1, "Ann")])
    daily_args = ("daily", "--landing", str(landing_dir), "--database", database)
    for movie_id in (1, 2):
        (landing_dir / "feed_pages.json").write_text(
            json.dumps(page(1, 1, [movie_id]), default=str)
        )
        assert command(*daily_args)["harvest"]["rows"] == 1

    external_export_path.write_text('{"id": 99}')
    command(
        "load-export", "--source", str(external_export_path), "--database", database
    )
    assert list(command(*daily_args)) == ["lake", "warehouse", "actor_csv"]
    assert collect_column_values(spark.table(f"{database}.movies"), "id") == [1, 2]

    catalogue = Catalogue(spark, str(tmp_path / "root"), database)
    current_dfs = (
        catalogue.store.read(),
        catalogue.lake.movies(),
        catalogue.warehouse.read(),
    )
    unused_dirs = [
        directory.partition("/root/")[2]
        for directory in command("list-unused", "--database", database)
    ]
    assert {directory.split("/")[0] for directory in unused_dirs} == {
        "store",
        "export",
        "lake",
        "warehouse",
        "actors",
    }
    assert not any(
        directory in path
        for directory in unused_dirs
        for df in current_dfs
        for path in df.inputFiles()
    )


@pytest.mark.parametrize(
    ("pages", "documents", "passes"), [(2_000, 1, 3), (1, 2_000, 8)]
)
def test_daily_job_avoids_redundant_scans_of_pages_and_movies(
    spark_that_shuffles, tmp_path, pages, documents, passes
):
    stored_movies = [
        {"doc_id": key, "id": -key, "created_at_text": None if key else str(DAY_1)}
        for key in range(documents)
    ]
    write_table(tmp_path, "stored_movies", stored_movies)
    write_table(
        tmp_path,
        "feed_pages",
        [page(key, 1, [0, 1, 1, None]) | {"feed_id": key} for key in range(pages)],
    )
    write_table(tmp_path, "credit_responses", [response(1, 1, "Ann", None)] * 2)
    with traffic(spark_that_shuffles) as io_metrics:
        actors_df = daily_catalog_run(spark_that_shuffles, str(tmp_path))
    assert_same_rows(actors_df.select("id", "actor"), [(1, "Ann"), (1, None)])
    assert io_metrics.read // max(pages, documents) <= passes


def test_lake_row_count_mismatch_fails_daily_job_and_rerun(
    spark, landing, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(
        lake, "read_own_export", lambda *args: read_own_export(*args).filter("id != 2")
    )
    for _ in range(2):
        with pytest.raises(RowCountError, match="has 2 movies, but the store has 3"):
            DailyJob(spark, landing, str(tmp_path / "root"), database).run()


def test_harvest_and_catch_up_commands_ingest_movies(spark, command, landing, tmp_path):
    write_table(landing, "feed_pages", [page(3, 2, [2])])
    assert (
        command(
            "harvest",
            "--landing",
            landing,
            "--run-dates",
            "2024-03-01",
            "--keep-repeats",
        )["rows"]
        == 3
    )
    command("catch-up", "--landing", landing)
    assert collect_column_values(
        Catalogue(spark, str(tmp_path / "root")).store.read(), "id"
    ) == [1, 2, 2, 3]


@pytest.mark.parametrize(
    "stage", ["run", "export", "fill_lake", "publish", "export_actors"]
)
def test_each_stage_raises_on_missing_input(spark, tmp_path, database, stage):
    job = DailyJob(spark, str(tmp_path / "nothing"), str(tmp_path / "root"), database)
    with pytest.raises(MissingInputError):
        getattr(job, stage)()


def test_commands_keep_shared_catalogue_up_to_date(
    spark, command, landing, tmp_path, database
):
    input_args = ("--landing", landing, "--database", database)
    assert command("daily", *input_args, "--run-dates", "2024-03-01")["warehouse"] == {
        "rows": 2
    }
    assert command("load-graph") == {
        "movies": 1,
        "actors": 2,
        "edges": 2,
        "rejected": 0,
    }

    for expected_inserts in (1, 0):
        report = command("increment", *input_args, "--run-dates", "2024-03-02")
        assert (report["warehouse"]["rows"], report["graph"]["edges"]) == (
            expected_inserts,
            expected_inserts,
        )

    write_table(landing, "credit_responses", [response(3, 2, "Cy")])
    assert command("backfill-credits", "--landing", landing) == {"changed": 1}
    assert command("compact-store") == {"removed": 0}
    assert command("type-dates", "--run-date", "2024-03-02", "--strict")["due"] == 0
    assert command("republish", "--database", database) == {"rows": 3}
    assert command("refresh-metrics", *input_args) == {"updated": 3}
    assert command("sync-graph", "--database", database) == {"add": 1}
    command("repair-graph", "--merge-spellings")
    command("export-graph", "--output", str(tmp_path / "import"))
    assert (
        spark.read.csv(
            latest_generation_path(spark, str(tmp_path / "import/edges")), header=True
        ).count()
        == 4
    )
    assert collect_column_values(
        Catalogue(spark, str(tmp_path / "root")).graph.actors.read(), "name"
    ) == ["Ann", "Bo", "Cy"]
    assert command(
        "neighbourhood", "--actor", "Bo", "--output", str(tmp_path / "around")
    ) == {"rows": 2}

    spark.range(2, 3).write.parquet(str(tmp_path / "ids"))
    deleted_counts = command(
        "withdraw", "--source", str(tmp_path / "ids"), "--database", database
    )
    assert deleted_counts == dict.fromkeys(
        ["stored_movies", "warehouse_movies", "movie_nodes", "actor_nodes", "acted_in"],
        1,
    )
    assert command("refresh-metrics", *input_args) == {"updated": 2}


def test_external_export_is_published_and_used_for_training(
    spark, command, tmp_path, database
):
    documents = [
        {
            "id": 1,
            "overview": "a haunted ship",
            "genre_ids": [27],
            "vote_count": 20,
            "vote_average": 4,
        },
        {
            "id": 2,
            "overview": "cooks in love",
            "genre_ids": [35],
            "vote_count": 20,
            "vote_average": 8,
        },
        {"id": 3, "overview": "love among cooks", "cast": [{"original_name": "Ann"}]},
    ]
    export_path = tmp_path / "export.json"
    database_args = ("--database", database)
    export_path.write_text("\n".join([*map(json.dumps, documents), "[]"]))
    assert command("load-export", "--source", str(export_path), *database_args) == {
        "rows": 4,
        "loaded": 3,
        "rejected": 1,
    }
    assert command("export-actors", "--single-file", *database_args) == {"rows": 1}

    for model, expected in (("genres", 35), ("ratings", 6.0)):
        model_args = (model, "--model-path", str(tmp_path / model), *database_args)
        command("train", *model_args)
        command("predict", *model_args, "--output", f"{tmp_path}/predicted_{model}")
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/predicted_{model}"), [(3, expected)]
        )


def test_cli_runs_query_by_name(spark, landing, tmp_path, capsys):
    main(["queries"])
    assert "run_page_cutoffs" in capsys.readouterr().out
    main(
        [
            "query",
            "run_page_cutoffs",
            "--tables",
            landing,
            "--save-to",
            str(tmp_path / "result"),
        ]
    )
    assert collect_column_values(
        spark.read.parquet(str(tmp_path / "result")), "run_date"
    ) == [DAY_1, DAY_2]
