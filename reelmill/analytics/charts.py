"""Reports on the daily trending charts. Window partitions are bounded by one run's used pages or one movie's dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    isnotnull,
    lag,
    max_by,
    min_by,
    regr_slope,
    row_number,
    struct,
    unix_date,
    when,
)

from reelmill.operators.listings import (
    RUN_KEYS,
    entries,
    listings,
    used_pages,
    select_entry_fields,
)


def compute_rank_changes(pages: DataFrame) -> DataFrame:
    """Rank the movies in each run's chart and add the previous day's rank and the day-over-day change."""
    movie_window = Window.partitionBy("feed_id", "id").orderBy("run_date")
    charted_previous_day = lag("run_date").over(movie_window) == date_sub("run_date", 1)
    return (
        entries(used_pages(select_entry_fields(pages, ["id"])))
        .filter(isnotnull("id"))
        .groupBy(*RUN_KEYS, "id")
        .agg(F.min(struct("page", "slot")).alias("first_seen"))
        .withColumn(
            "chart_rank",
            row_number().over(Window.partitionBy(*RUN_KEYS).orderBy("first_seen")),
        )
        .withColumn(
            "previous_rank",
            when(charted_previous_day, lag("chart_rank").over(movie_window)),
        )
        .withColumn("climb", col("previous_rank") - col("chart_rank"))
        .drop("first_seen")
    )


def find_streaks(pages: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which a feed listed a movie, with the best page reached in each."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_key = date_sub(
        "run_date",
        row_number().over(Window.partitionBy("feed_id", "id").orderBy("run_date")),
    )
    return (
        listings(pages)
        .groupBy("feed_id", "id", "run_date")
        .agg(F.min("page").alias("page"))
        .withColumn("stretch", streak_key)
        .groupBy("feed_id", "id", "stretch")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.min("page").alias("best_page"),
        )
        .drop("stretch")
    )


def compute_popularity_trends(pages: DataFrame) -> DataFrame:
    """Compute first and last popularity and the least-squares daily slope for each movie listed on multiple days.

    Daily popularity is the maximum finite value across all feeds.
    """
    finite_listings = listings(pages, ["popularity"]).filter(
        F.abs("popularity") < float("inf")
    )
    return (
        finite_listings.groupBy("id", "run_date")
        .agg(F.max("popularity").alias("popularity"))
        .groupBy("id")
        .agg(
            count("*").alias("days_listed"),
            min_by("popularity", "run_date").alias("first_popularity"),
            max_by("popularity", "run_date").alias("last_popularity"),
            regr_slope("popularity", unix_date("run_date")).alias("daily_trend"),
        )
        .filter(col("days_listed") > 1)
    )
