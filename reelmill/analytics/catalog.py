"""Reports on warehouse movies. Each distinct non-null id counts as one movie, even if it has multiple rows."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    when,
    year,
)

from reelmill.operators.dedup import last_per_key
from reelmill.operators.joins import salted_join
from reelmill.operators.ranking import top_k


def filter_non_null_ids(movies: DataFrame) -> DataFrame:
    return movies.filter(isnotnull("id"))


def is_rated(min_votes: int) -> Column:
    return (col("vote_count") >= min_votes) & col("vote_average").between(0, 10)


def created_before(cutoff: datetime.date | None) -> Column:
    """Return a never-null predicate for rows created before `cutoff`. Matches every row if `cutoff` is None."""
    return (
        lit(True)
        if cutoff is None
        else coalesce(col("created_at").cast("date") < cutoff, lit(False))
    )


def compute_daily_growth(movies: DataFrame) -> DataFrame:
    """Count movies added per day, with a 7-day rolling sum and a running total. Includes days with no additions."""
    created_day = col("created_day")
    daily_counts = (
        movies.select("id", "created_at")
        .dropna()
        .groupBy("id")
        .agg(F.min("created_at").cast("date").alias("busy_day"))
        .groupBy("busy_day")
        .count()
    )
    # The unpartitioned windows are safe because there is only one row per day from here on.
    fill_end_date = coalesce(
        date_sub(lead("busy_day").over(Window.orderBy("busy_day")), 1), "busy_day"
    )
    date_window = Window.orderBy(created_day)
    return (
        daily_counts.withColumn("until", fill_end_date)
        .withColumn("created_day", explode(sequence("busy_day", "until")))
        .select(
            created_day,
            when(created_day == col("busy_day"), col("count"))
            .otherwise(0)
            .alias("added"),
        )
        .withColumn("added_7d", F.sum("added").over(date_window.rowsBetween(-6, 0)))
        .withColumn("total", F.sum("added").over(date_window))
    )


def compute_genre_statistics(movies: DataFrame) -> DataFrame:
    """Aggregate movies, votes and vote-weighted rating by genre and release year. Genre subtotals have a null year."""
    movies = filter_non_null_ids(movies)
    vote_stats = F.max(when(is_rated(1), struct("vote_count", "vote_average")))
    movie_stats = (
        movies.groupBy("id")
        .agg(
            year(F.min("release_date")).alias("release_year"),
            vote_stats.alias("figures"),
        )
        .filter(isnotnull("release_year"))
    )
    genres = (
        movies.select("id", explode("genre_ids").alias("genre_id")).dropna().distinct()
    )
    votes = col("figures.vote_count")
    rating = col("figures.vote_average")
    return (
        salted_join(genres, movie_stats, ["id"], skew_from=movies)
        .groupingSets(
            [("genre_id", "release_year"), ("genre_id",)], "genre_id", "release_year"
        )
        .agg(
            count("*").alias("movies"),
            coalesce(F.sum(votes), lit(0)).alias("votes"),
            (F.sum(votes * rating) / F.sum(votes)).alias("mean_rating"),
        )
    )


def get_top_rated(movies: DataFrame, top_n: int = 10, min_votes: int = 50) -> DataFrame:
    """Return the `top_n` highest-rated movies per original language among those with at least `min_votes` votes."""
    order_cols = ["vote_count", "vote_average", "title"]
    eligible = filter_non_null_ids(movies).filter(
        isnotnull("original_language") & is_rated(min_votes)
    )
    deduped = last_per_key(
        eligible.select("original_language", "id", *order_cols),
        ["original_language", "id"],
        order_cols,
    )
    top_rated = top_k(
        deduped,
        ["original_language"],
        [desc("vote_average"), desc("vote_count"), "id"],
        top_n,
    )
    return top_rated.select(
        "original_language", "place", "id", "title", "vote_average", "vote_count"
    )
