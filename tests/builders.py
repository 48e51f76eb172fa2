"""Test data builders. Rows are dicts, and omitted columns default to null."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.schemas import ACTED_IN, TABLES

DAY_1, DAY_2, DAY_3 = (datetime.date(2024, 3, day) for day in (1, 2, 3))


def start_of_day(day: datetime.date) -> datetime.datetime:
    return datetime.datetime.combine(day, datetime.time())


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_edges_df(spark: SparkSession, edges) -> DataFrame:
    return create_df(
        spark, ACTED_IN, [{"actor": actor, "title": title} for actor, title in edges]
    )


def write_table(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append `rows` as a new Parquet file to the table `table_name` in `data_dir`."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
    pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")


def cast(*names: str | None) -> list[dict]:
    return [{"known_for_department": "Acting", "original_name": name} for name in names]


def page(
    fetch_id: int, page_number: int, ids: list | None, run_date: datetime.date = DAY_1
) -> dict:
    """Build a page row for feed 1 listing the movies in `ids`, or a failed page if `ids` is None."""
    results = ids and [
        {"id": movie_id, "title": f"Movie {movie_id}", "release_date": "2020-05-17"}
        for movie_id in ids
    ]
    success = False if ids is None else None
    return _make_fetch_metadata(fetch_id, run_date) | {
        "run_date": run_date,
        "page": page_number,
        "success": success,
        "results": results,
    }


def response(fetch_id: int, movie_id: int, *names: str) -> dict:
    return _make_fetch_metadata(fetch_id, DAY_1) | {
        "movie_id": movie_id,
        "id": movie_id,
        "cast_list": cast(*names),
        "crew_list": [],
    }


def _make_fetch_metadata(fetch_id: int, day: datetime.date) -> dict:
    timestamp = start_of_day(day) + datetime.timedelta(seconds=fetch_id)
    return {
        "fetch_id": fetch_id,
        "fetched_at": timestamp,
        "landed_at": timestamp,
        "feed_id": 1,
    }
