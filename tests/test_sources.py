import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, struct, to_json

from reelmill.schemas import (
    ACTED_IN,
    DOCUMENT,
    EXPORT_LINE,
    JSON_KEYS,
    LONG,
    MOVIE,
    TEXT,
    build_struct,
)
from reelmill.sources.csv_files import read_csv, write_csv
from reelmill.sources.export import (
    parse_lines,
    read_export,
    read_own_export,
    write_export,
)
from reelmill.sources.lake import Lake, read_all_generations
from reelmill.sources.readiness import (
    MissingInputError,
    dataset_ready,
    has_matching_rows,
)
from reelmill.sources.scratch import MaterializedStep, discard_scratch
from reelmill.sources.tables import read_table
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.warehouse import Warehouse
from tests.builders import create_edges_df, create_df
from tests.compare import assert_same_rows, collect_sorted_rows, collect_column_values

ID_SCHEMA = build_struct(id=LONG)
JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " outer ",
    "a,b",
    '"',
    '""',
    'a"b',
    '"quoted"',
    "\\",
    'a\\"b',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
EDGE_CASE_STRINGS += [
    "\n",
    "\r",
    "#note",
    "\t",
    "\0",
    "a\0b",
    "﻿mark",
    "null",
    "\\N",
    " ",
    "é王\U0001f3ac",
]


def movies(spark, *ids):
    return create_df(spark, MOVIE, [{"id": movie_id} for movie_id in ids])


def inject_task_failure(df):
    """Return a DataFrame with the same columns whose tasks fail when it is written."""
    return df.repartition(2).withColumn("id", raise_error("stopped").cast("long"))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, single_file):
    rows = [
        (actor, title) for actor in EDGE_CASE_STRINGS for title in EDGE_CASE_STRINGS
    ]
    assert write_csv(create_edges_df(spark, rows), str(tmp_path), single_file) == len(
        rows
    )
    assert_same_rows(read_csv(spark, [str(tmp_path)], ACTED_IN.names), rows)

    part_files = list(tmp_path.rglob("*.csv"))
    assert (len(part_files) == 1) == single_file
    parsed_rows = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [
                (row["actor"], row["title"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == sorted(
        (actor or "", title or "") for actor, title in rows
    )


def test_csv_fields_are_read_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"title,actor\nHit,Ann\n")
    (tmp_path / "two.csv").write_bytes(b"extra,actor,title\r\n1,Bo,Flop\r\n")
    paths = [str(tmp_path / name) for name in ("one.csv", "two.csv")]
    assert_same_rows(
        read_csv(spark, paths, ACTED_IN.names), [("Ann", "Hit"), ("Bo", "Flop")]
    )


def test_export_round_trips_through_both_readers(spark, odd_dir, tmp_path):
    documents_df = read_table(spark, odd_dir, "stored_movies")
    write_export(documents_df.union(documents_df), str(tmp_path))
    write_export(documents_df, str(tmp_path))

    # Compare as JSON so NaN values match. Dates are excluded because they are truncated to milliseconds,
    # and adding 0.0 normalizes negative zero, which the JSON round trip does not preserve.
    compared_columns = [
        name
        for name in MOVIE.names
        if name not in ("created_at", "release_date", "popularity")
    ]
    row_json = to_json(struct(*compared_columns, col("popularity") + 0.0))
    expected = collect_sorted_rows(documents_df.select(row_json))
    assert_same_rows(read_own_export(spark, str(tmp_path)).select(row_json), expected)
    assert_same_rows(
        parse_lines(read_export(spark, str(tmp_path))).select(row_json), expected
    )
    lines = [
        line
        for part_file in tmp_path.rglob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {tuple(JSON_KEYS.values())}


def test_lake_quarantines_malformed_external_lines_and_fails_on_malformed_internal_export(
    spark, tmp_path
):
    export_path = tmp_path / "export.json"
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(MissingInputError, match="export"):
        read_export(spark, str(export_path))
    # The second line is intentionally truncated.
    export_path.write_text('{"id": 1}\n{"id": 2\n')
    assert lake.load_lines(read_export(spark, str(export_path))) == {
        "rows": 2,
        "loaded": 1,
        "rejected": 1,
    }
    assert collect_column_values(lake.movies(), "id") == [1]
    assert_same_rows(lake.quarantine(), [(None, "export.json", '{"id": 2')])
    metadata = pq.read_metadata(next((tmp_path / "lake").rglob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "SNAPPY"
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        lake.load_own_export(str(export_path))
    assert collect_column_values(lake.movies(), "id") == [1]


def test_duplicate_json_key_uses_last_value_and_session_config_is_unchanged(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    lake = Lake(spark, str(tmp_path))
    lake.load_lines(
        create_df(spark, EXPORT_LINE, [{"line_id": 1, "body": '{"id": 1, "id": 2}'}])
    )
    assert collect_column_values(lake.movies(), "id") == [2]
    assert spark.conf.getAll == original_conf


def test_failed_export_or_csv_write_preserves_previous_output(spark, tmp_path):
    documents_df = create_df(spark, DOCUMENT, [{"id": 1}])
    for write, df, path in (
        (write_export, documents_df, "export"),
        (write_csv, documents_df.select("id"), "csv"),
    ):
        write(df, f"{tmp_path}/{path}")
        with pytest.raises(JOB_FAILURE_EXCEPTIONS):
            write(inject_task_failure(df), f"{tmp_path}/{path}")
    assert collect_column_values(
        read_own_export(spark, f"{tmp_path}/export"), "id"
    ) == [1]
    assert collect_column_values(
        read_csv(spark, [f"{tmp_path}/csv"], ["id"]), "id"
    ) == ["1"]


def test_read_all_generations_maps_legacy_department_field(spark, tmp_path):
    for generation, field in enumerate(["know_for_department", "known_for_department"]):
        member_expr = f"named_struct('{field}', 'Acting', 'original_name', 'Ann')"
        spark.sql(
            f"SELECT {generation}L AS id, array({member_expr}) AS cast_list"
        ).write.parquet(f"{tmp_path}/{generation}")
    merged_df = read_all_generations(spark, str(tmp_path))
    assert merged_df.schema.simpleString() == MOVIE.simpleString()
    assert_same_rows(
        merged_df.select("id", "cast_list.known_for_department"),
        [(0, ["Acting"]), (1, ["Acting"])],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        table.replace(inject_task_failure(spark.range(5)))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    reopened = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    assert collect_column_values(reopened.read(), "id") == [10, 11]
    assert collect_column_values(reopened.read(version=1), "id") == [0, 1]
    assert not set(reopened.unused_folders()) & set(
        map(reopened.location_of, reopened.folders)
    )


def test_stale_writer_fails_to_commit(spark, tmp_path):
    writer, stale_writer = (
        VersionedTable(spark, str(tmp_path), ID_SCHEMA) for _ in range(2)
    )
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(1))


def test_update_rewrites_only_affected_directories(spark, tmp_path):
    source_path = tmp_path / "source"
    spark.range(2).write.parquet(str(source_path))
    table = VersionedTable(spark, str(tmp_path / "table"), ID_SCHEMA).start_from(
        str(source_path)
    )
    table.append(spark.range(5, 7))
    unaffected_dir = table.folders[0]
    table.update(lambda df: df.filter("id = 6"), lambda df: df.replace(6, 60))
    assert table.folders[0] == unaffected_dir
    table.update(lambda df: df.filter("id = 1"), lambda df: df.replace(1, 10))
    assert collect_column_values(table.read(), "id") == [0, 5, 10, 60]
    assert collect_column_values(spark.read.parquet(str(source_path)), "id") == [0, 1]


def test_warehouse_publish_replaces_table_atomically(spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database)
    warehouse.publish(movies(spark, 1, 2))
    assert collect_column_values(spark.table(f"{database}.movies"), "id") == [1, 2]
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        warehouse.publish(inject_task_failure(movies(spark, 3)))
    assert collect_column_values(warehouse.read(), "id") == [1, 2]
    warehouse.publish(warehouse.read().filter("id = 2"))

    spark.sql(f"DROP TABLE {warehouse.name}")
    warehouse.restore()
    assert collect_column_values(warehouse.read(), "id") == [2]


def test_warehouse_append_matches_columns_by_name_and_is_idempotent(
    spark, tmp_path, database
):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), database)
    batch_df = movies(spark, 1, 5).select(*reversed(MOVIE.names))
    with pytest.raises(MissingInputError):
        warehouse.append(batch_df, "first")
    warehouse.publish(movies(spark, 1))
    original_files = set(warehouse.read().inputFiles())
    with pytest.raises(ValueError, match="missing columns: title"):
        warehouse.append(batch_df.drop("title"), "first")
    assert [warehouse.append(batch_df, "first") for _ in range(2)] == [2, 0]
    assert collect_column_values(warehouse.read(), "id") == [1, 1, 5]
    assert original_files < set(warehouse.read().inputFiles())


def test_dataset_is_not_ready_while_write_is_in_progress(spark, tmp_path):
    assert not dataset_ready(spark, str(tmp_path / "missing"))
    assert not dataset_ready(spark, str(tmp_path))
    (tmp_path / "part-0").write_text("rows")
    assert dataset_ready(spark, str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    assert not dataset_ready(spark, str(tmp_path))
    assert [
        has_matching_rows(spark.range(3), col("id") == target_id)
        for target_id in (2, 3)
    ] == [True, False]


def test_read_table_supports_json_lines(spark, tmp_path):
    (tmp_path / "movie_nodes.json").write_text('{"title": "Hit", "unknown": 1}\n')
    nodes_df = read_table(spark, str(tmp_path), "movie_nodes")
    assert nodes_df.schema == build_struct(title=TEXT)
    assert collect_column_values(nodes_df, "title") == ["Hit"]


def test_materialized_step_writes_to_session_checkpoint_dir(spark):
    step = MaterializedStep(spark.range(4), total=F.sum("id"))
    assert step.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (step.count, step.measures["total"]) == (4, 6)


def test_discard_scratch_preserves_unrelated_files_in_checkpoint_dir(spark):
    step = MaterializedStep(spark.range(1))
    unrelated_file = Path(spark.conf.get("spark.checkpoint.dir"), "foreign")
    unrelated_file.touch()
    discard_scratch()
    assert unrelated_file.exists() and not Path(step.path).exists()
