"""Streaming ingestion metrics: hourly fetch health and daily top trending movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, hour, unix_date
from pyspark.sql.streaming import StreamingQuery

from reelmill.functions.dates import epoch_micros, hour_start
from reelmill.functions.nested import size_or_zero
from reelmill.operators.dedup import last_per_key
from reelmill.operators.listings import listings, page_failed, within_page_limit
from reelmill.operators.ranking import top_k
from reelmill.schemas import BOOLEAN, DATE, INT, LONG, TIMESTAMP, build_struct
from reelmill.sources.sliced import PartitionedTable
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.job import StreamJob, UpsertTable

REQUEST_SCHEMA = build_struct(
    fetch_id=LONG, hour_start=TIMESTAMP, failed=BOOLEAN, late=BOOLEAN, entries=INT
)
HOURLY_HEALTH_SCHEMA = build_struct(
    hour_start=TIMESTAMP, requests=LONG, failures=LONG, late=LONG, entries=LONG
)
FEED_LISTING_SCHEMA = build_struct(run_date=DATE, id=LONG, feed_id=LONG, page=INT)
TOP_MOVIE_SCHEMA = build_struct(
    run_date=DATE, place=INT, id=LONG, feeds=LONG, best_page=INT
)

LATE_AFTER_MICROS = 3_600 * 1_000_000


class FetchHealthJob(StreamJob):
    """Counts requests, failures, late arrivals and entries per clock hour.

    A duplicate response may arrive arbitrarily late, but it always has the same fetch hour. Requests are therefore
    stored partitioned by hour, and each batch re-aggregates only the affected hours. No Spark state store is used.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        epoch_hour = unix_date(col("hour_start").cast("date")) * 24 + hour("hour_start")
        self.requests = PartitionedTable(
            spark, f"{path}/requests", REQUEST_SCHEMA, epoch_hour
        )
        self.hours = VersionedTable(spark, f"{path}/hours", HOURLY_HEALTH_SCHEMA)

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        delay_micros = epoch_micros(col("landed_at")) - epoch_micros(col("fetched_at"))
        requests = pages.select(
            "fetch_id",
            hour_start(col("fetched_at")).alias("hour_start"),
            page_failed().alias("failed"),
            (delay_micros > LATE_AFTER_MICROS).alias("late"),
            size_or_zero("results.id").alias("entries"),
        )
        return self._start(requests, interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.requests.append(batch_df, batch_id)
        affected_requests = self.requests.read_slices(
            self.requests.slices_of(batch_df)
        ).distinct()
        hourly_df = affected_requests.groupBy("hour_start").agg(
            count("*").alias("requests"),
            count_if("failed").alias("failures"),
            count_if("late").alias("late"),
            F.sum("entries").alias("entries"),
        )
        # An hour's request count never decreases, so the row with the highest count is the latest.
        self.hours.replace(
            last_per_key(
                self.hours.read().union(hourly_df), ["hour_start"], ["requests"]
            ),
            batch_id,
        )
        self.requests.fold()

    def read(self) -> DataFrame:
        return self.hours.read()


class DailyTopMoviesJob(StreamJob):
    """Ranks the top movies per run date by feed count. Each batch re-ranks only the affected dates."""

    def __init__(self, spark: SparkSession, path: str, places: int = 10):
        super().__init__(spark, path)
        self.places = places
        self.sightings = UpsertTable(
            spark, f"{path}/sightings", FEED_LISTING_SCHEMA, _get_min_page_per_feed
        )
        self.top = VersionedTable(spark, f"{path}/top", TOP_MOVIE_SCHEMA)

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._start(
            listings(pages.filter(within_page_limit())).select(
                *FEED_LISTING_SCHEMA.names
            ),
            interval,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.upsert(batch_df, batch_id)
        is_affected = col("run_date").isin(
            [row.run_date for row in batch_df.select("run_date").distinct().collect()]
        )
        movie_stats = (
            self.sightings.read()
            .filter(is_affected)
            .groupBy("run_date", "id")
            .agg(count("*").alias("feeds"), F.min("page").alias("best_page"))
        )
        ranked_df = top_k(
            movie_stats, ["run_date"], [desc("feeds"), "best_page", "id"], self.places
        )
        self.top.replace(
            self.top.read().filter(~is_affected).unionByName(ranked_df), batch_id
        )

    def read(self) -> DataFrame:
        return self.top.read()


def _get_min_page_per_feed(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("run_date", "id", "feed_id").agg(
        F.min("page").alias("page")
    )
