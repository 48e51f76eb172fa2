"""Fetch pages and credits from the service into the landing directory.

Requests are distributed over a fixed number of Spark tasks, which limits concurrency against the service. Each response
is written with its raw `body`. A request that gets no response is recorded as a failure with its `fault` and does not
affect other requests. Fetching the same runs again sends only the requests that still have no response. However, a
task that fails before completing repeats its requests when retried.
"""

import datetime
import itertools
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnotnull, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from reelmill.functions.dates import utc_now
from reelmill.operators.columns import conform_to_schema
from reelmill.operators.dedup import first_per_key
from reelmill.operators.joins import salted_join, find_new_rows
from reelmill.operators.listings import (
    PAGE_LIMIT,
    RUN_KEYS,
    listings,
    page_failed,
    within_page_limit,
)
from reelmill.operators.ranking import number_rows
from reelmill.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LISTED_MOVIE,
    LONG,
    TABLES,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from reelmill.sources import files
from reelmill.sources.scratch import materialize
from reelmill.sources.service import (
    CREDITS_PATH,
    PAGE_PATH,
    ServiceClient,
    ServiceError,
)
from reelmill.sources.tables import read_table_or_empty, table_path

# Response schemas. Credit fields must follow the landing schema's order, as the cast renames some of them by position.
_MEMBER = build_struct(
    id=LONG, name=TEXT, original_name=TEXT, known_for_department=TEXT, gender=INT
)
PAGE_BODY = build_struct(
    success=BOOLEAN, status_message=TEXT, results=ArrayType(LISTED_MOVIE)
)
CREDITS_BODY = build_struct(
    id=LONG,
    cast=ArrayType(build_struct(_MEMBER, character=TEXT, order=INT)),
    crew=ArrayType(build_struct(_MEMBER, department=TEXT, job=TEXT)),
)

_RESPONSES_PER_BATCH = 256

Call = Callable[[dict], Iterator[dict]]


class Fetcher:
    """Calls `service` with up to `connections` concurrent requests and appends responses to the `landing` tables."""

    def __init__(self, service: ServiceClient, landing: str, connections: int = 8):
        self.service = service
        self.landing = landing
        self.connections = connections

    def fetch(self, runs: DataFrame, stored: DataFrame | None = None) -> dict:
        """Land the pages for `runs` (feed_id, run_date, language), then the credits for movies not in `stored`.

        Returns the page and credit request counts, and the number of requests without a response as `unanswered`.
        """
        new_pages = self.land_pages(runs)
        pages = self._pages_of(runs)
        started_at = pages.agg(F.min("fetched_at")).scalar()
        responses = read_landed(runs.sparkSession, self.landing, "credit_responses")
        fetched_ids = responses.where(
            isnull("fault") & (col("fetched_at") >= started_at)
        ).selectExpr("movie_id AS id")
        ids_to_skip = (
            fetched_ids if stored is None else fetched_ids.union(stored.select("id"))
        )
        new_credits = self.land_credits(build_credit_requests(pages, runs, ids_to_skip))
        failure_count = sum(
            df.where(isnotnull("fault")).count() for df in (new_pages, new_credits)
        )
        return {
            "pages": new_pages.count(),
            "credits": new_credits.count(),
            "unanswered": failure_count,
        }

    def land_pages(self, runs: DataFrame) -> DataFrame:
        """Paginate each run from its last fetched page to its first failure or the page limit. Return the new pages."""
        service = self.service

        def paginate(run: dict) -> Iterator[dict]:
            for page in range((run["answered"] or 0) + 1, PAGE_LIMIT + 1):
                yield (
                    response := _fetch_response(
                        service, PAGE_PATH, run | {"page": page}
                    )
                )
                if (
                    "fault" in response
                    or json.loads(response["body"]).get("success") is False
                ):
                    return

        last_page = F.max(when(page_failed(), PAGE_LIMIT).otherwise(col("page"))).alias(
            "answered"
        )
        progress = (
            self._pages_of(runs)
            .where(isnull("fault"))
            .groupBy(*RUN_KEYS)
            .agg(last_page)
        )
        key_schema = build_struct(feed_id=LONG, run_date=DATE, page=INT)
        responses = self._ask(
            runs.join(progress, list(RUN_KEYS), "left"), paginate, key_schema
        )
        parsed = responses.withColumn("parsed", from_json("body", PAGE_BODY)).select(
            "*", "parsed.*"
        )
        success = when(isnull("fault"), col("success")).otherwise(False)
        return self._land(parsed.withColumn("success", success), "feed_pages")

    def land_credits(self, requests: DataFrame) -> DataFrame:
        """Fetch the credits for each (feed_id, movie_id, language) and return the landed responses."""
        service = self.service

        def fetch_credits(request: dict) -> Iterator[dict]:
            yield _fetch_response(service, CREDITS_PATH, request)

        responses = self._ask(
            requests, fetch_credits, build_struct(feed_id=LONG, movie_id=LONG)
        )
        schema = TABLES["credit_responses"]
        credit_columns = {
            f"{key}_list": col("parsed")[key].cast(schema[f"{key}_list"].dataType)
            for key in ("cast", "crew")
        }
        parsed = responses.withColumn("parsed", from_json("body", CREDITS_BODY))
        return self._land(
            parsed.withColumns({"id": col("parsed.id"), **credit_columns}),
            "credit_responses",
        )

    def _pages_of(self, runs: DataFrame) -> DataFrame:
        pages = read_landed(runs.sparkSession, self.landing, "feed_pages")
        # Filter on the date range to enable partition pruning.
        min_date, max_date = runs.agg(F.min("run_date"), F.max("run_date")).first()
        return pages.where(col("run_date").between(lit(min_date), lit(max_date))).join(
            runs, list(RUN_KEYS), "left_semi"
        )

    def _ask(
        self, requests: DataFrame, fetch_fn: Call, key_schema: StructType
    ) -> DataFrame:
        """Send `requests` and return the raw responses with their key columns, numbered from 0 by request time."""
        schema = build_struct(key_schema, fetched_at=TIMESTAMP, body=TEXT, fault=TEXT)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses = (
                response
                for batch in batches
                for request in batch.to_pylist()
                for response in fetch_fn(request)
            )
            for response_batch in itertools.batched(responses, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(response_batch), arrow_schema)

        responses = materialize(
            requests.repartition(self.connections).mapInArrow(fetch_partition, schema)
        )
        return number_rows(responses, ["fetched_at", *key_schema.names], "number")

    def _land(self, responses: DataFrame, table: str) -> DataFrame:
        spark = responses.sparkSession
        path = table_path(self.landing, table)
        existing = read_landed(spark, self.landing, table)
        last_id = existing.agg(F.max("fetch_id")).first()[0] or 0
        with_metadata = responses.withColumns(
            {"fetch_id": col("number") + (last_id + 1), "landed_at": utc_now()}
        )
        # Partition pages by date unless the table is already unpartitioned: Spark would then ignore the existing files.
        is_unpartitioned = any(
            name.endswith(".parquet") for name in files.list_names(spark, path)
        )
        partition_col = (
            "run_date"
            if "run_date" in existing.columns and not is_unpartitioned
            else None
        )
        conform_to_schema(with_metadata, existing.schema).write.parquet(
            path, mode="append", partitionBy=partition_col
        )
        return read_landed(spark, self.landing, table).where(col("fetch_id") > last_id)


def read_landed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read a landing table with each request's raw `body` or `fault`. A missing table is read as empty."""
    return read_table_or_empty(
        spark, landing, table, build_struct(TABLES[table], body=TEXT, fault=TEXT)
    )


def build_credit_requests(
    pages: DataFrame, runs: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build one request per movie on the usable `pages`, deduplicated across feeds and excluding `stored` movies."""
    movies = (
        listings(pages.where(within_page_limit()))
        .groupBy("id")
        .agg(F.min("feed_id").alias("feed_id"))
    )
    new_movies = movies if stored is None else find_new_rows(movies, stored, ["id"])
    languages = first_per_key(
        runs.select("feed_id", "language"), ["feed_id"], ["language"]
    )
    return salted_join(new_movies, languages, ["feed_id"]).withColumnRenamed(
        "id", "movie_id"
    )


def _fetch_response(service: ServiceClient, path: str, request: dict) -> dict:
    record = request | {
        "fetched_at": datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    }
    try:
        return record | {"body": service.get(path, request)}
    except ServiceError as error:
        return record | {"fault": str(error)}
