"""Query wrappers that run each streaming job to completion on the tables in `data_dir` and return its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, get

from reelmill.schemas import TRIMMED_RESPONSE
from reelmill.sources.lake import Lake
from reelmill.sources.scratch import scratch_path
from reelmill.sources.tables import read_table, stream_table
from reelmill.sources.trial import create_temp_graph
from reelmill.streaming.harvest import LatestCreditsJob, NewMoviesJob
from reelmill.streaming.ingest import GraphMergeJob, start_export_ingest
from reelmill.streaming.matching import CreditMatchJob
from reelmill.streaming.monitoring import DailyTopMoviesJob, FetchHealthJob


def stream_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies in the feed page stream that are not already stored."""
    job = NewMoviesJob(
        spark,
        scratch_path(spark, "new-movies"),
        read_table(spark, data_dir, "stored_movies"),
    )
    job.start(stream_table(spark, data_dir, "feed_pages")).awaitTermination()
    return job.read().select("id", "title", "fetch_id", "run_date")


def stream_latest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest credits from the response stream."""
    job = LatestCreditsJob(spark, scratch_path(spark, "latest-credits"))
    job.start(
        stream_table(spark, data_dir, "credit_responses", schema=TRIMMED_RESPONSE)
    ).awaitTermination()
    return job.read().select(
        "movie_id",
        "fetch_id",
        "fetched_at",
        array_size("cast_list").alias("cast_size"),
        array_size("crew_list").alias("crew_size"),
        get("cast_list", 0)["original_name"].alias("lead_actor"),
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export lines into the lake with exactly-once semantics."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    start_export_ingest(
        stream_table(spark, data_dir, "export_lines"), lake
    ).awaitTermination()
    return lake.lines().select(
        "line_id", "status", "id", "title", array_size("cast_list").alias("cast_size")
    )


def stream_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the graph as they arrive, and return every edge with its delivery times."""
    job = GraphMergeJob(create_temp_graph(spark, data_dir))
    job.start(stream_table(spark, data_dir, "cast_rows")).awaitTermination()
    return job.read()


def stream_listing_credit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stream of listings with the stream of credits responses."""
    job = CreditMatchJob(spark, scratch_path(spark, "credit-matches"))
    pages, responses = (
        stream_table(spark, data_dir, name)
        for name in ("feed_pages", "credit_responses")
    )
    job.start(pages, responses).awaitTermination()
    return job.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of requests, failures, late arrivals and entries."""
    job = FetchHealthJob(spark, scratch_path(spark, "fetch-health"))
    job.start(stream_table(spark, data_dir, "feed_pages")).awaitTermination()
    return job.read()


def stream_daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per day, ranked by the number of feeds that list them."""
    job = DailyTopMoviesJob(spark, scratch_path(spark, "top-movies"))
    job.start(stream_table(spark, data_dir, "feed_pages")).awaitTermination()
    return job.read()
