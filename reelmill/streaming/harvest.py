"""Streaming ingestion of new movies from feed pages and of each movie's latest credits from responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.credits import CREDIT_LISTS, answered, is_error, trim_credits
from reelmill.operators.dedup import first_per_key, last_per_key
from reelmill.operators.joins import find_new_rows
from reelmill.operators.listings import listings, within_page_limit
from reelmill.parallel import run_concurrently
from reelmill.schemas import (
    DATE,
    FETCH,
    INT,
    LISTED_MOVIE,
    LONG,
    MOVIE,
    TIMESTAMP,
    build_struct,
)
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.job import StreamJob, UpsertTable

NEW_MOVIE_SCHEMA = build_struct(LISTED_MOVIE, fetch_id=LONG, slot=INT, run_date=DATE)
LATEST_CREDITS_SCHEMA = build_struct(
    movie_id=LONG,
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
    **{name: MOVIE[name].dataType for name in CREDIT_LISTS},
)
ERROR_RESPONSE_SCHEMA = build_struct(FETCH, movie_id=LONG)


class NewMoviesJob(StreamJob):
    """Collects movies missing from `stored`, keeping the earliest fetched listing of each even if it arrives late."""

    def __init__(self, spark: SparkSession, path: str, stored: DataFrame):
        super().__init__(spark, path)
        self.stored = stored
        self.movies = UpsertTable(
            spark, f"{path}/movies", NEW_MOVIE_SCHEMA, _get_earliest_listings
        )

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        listings_df = listings(pages.filter(within_page_limit()), LISTED_MOVIE.names)
        return self._start(listings_df.select(*NEW_MOVIE_SCHEMA.names), interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.movies.upsert(
            find_new_rows(_get_earliest_listings(batch_df), self.stored, ["id"]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.movies.read()


class LatestCreditsJob(StreamJob):
    """Upserts each movie's latest trimmed credits. Error responses go to `errors` and never overwrite credits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.credits = UpsertTable(
            spark, f"{path}/credits", LATEST_CREDITS_SCHEMA, _get_latest_responses
        )
        self.errors = VersionedTable(spark, f"{path}/errors", ERROR_RESPONSE_SCHEMA)

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self._start(trim_credits(responses), interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.credits.upsert(answered(batch_df), batch_id),
            lambda: self.errors.append(batch_df.filter(is_error()), batch_id),
        )
        self.errors.fold()

    def read(self) -> DataFrame:
        return self.credits.read()


def _get_earliest_listings(listed: DataFrame) -> DataFrame:
    return first_per_key(listed, ["id"], ["fetch_id", "slot"])


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    return last_per_key(responses, ["movie_id"], ["fetch_id"])
