"""Query entry points that run the analytics reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics.catalog import (
    compute_genre_statistics,
    compute_daily_growth,
    get_top_rated,
)
from reelmill.analytics.charts import (
    compute_popularity_trends,
    compute_rank_changes,
    find_streaks,
)
from reelmill.analytics.history import AttributeHistory, build_cast_change_feed
from reelmill.analytics.people import summarize_careers, find_frequent_collaborators
from reelmill.analytics.sketches import ActorSketchStore, compute_popularity_quantiles
from reelmill.sources.scratch import scratch_path
from reelmill.sources.tables import read_table


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies added to the catalogue each day."""
    return compute_daily_growth(read_table(spark, data_dir, "warehouse_movies"))


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise movies, votes and ratings by genre and release year."""
    return compute_genre_statistics(read_table(spark, data_dir, "warehouse_movies"))


def top_rated_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-rated movies for each original language."""
    return get_top_rated(read_table(spark, data_dir, "warehouse_movies"))


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each actor's filmography."""
    return summarize_careers(read_table(spark, data_dir, "warehouse_movies"))


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs with at least two movies in common."""
    return find_frequent_collaborators(read_table(spark, data_dir, "warehouse_movies"))


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each feed's daily chart and compute day-over-day rank changes."""
    return compute_rank_changes(read_table(spark, data_dir, "feed_pages"))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a movie trended in a feed."""
    return find_streaks(read_table(spark, data_dir, "feed_pages"))


def movie_popularity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity trend of each movie listed on multiple days."""
    return compute_popularity_trends(read_table(spark, data_dir, "feed_pages"))


def movie_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each movie's title and release date."""
    history = AttributeHistory(spark, scratch_path(spark, "history"))
    history.add(read_table(spark, data_dir, "feed_pages"))
    return history.versions.read()


def cast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actors added to or removed from each movie's cast."""
    return build_cast_change_feed(read_table(spark, data_dir, "credit_responses"))


def approx_actors_by_language_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actor counts by language and release year from persisted sketches."""
    sketch_store = ActorSketchStore(spark, scratch_path(spark, "actor-sketches"))
    sketch_store.add(read_table(spark, data_dir, "warehouse_movies"))
    return sketch_store.estimates()


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily popularity quantiles by original language."""
    return compute_popularity_quantiles(read_table(spark, data_dir, "feed_pages"))
