"""Reports on the actors and directors named in the warehouse's credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
)

from reelmill.analytics.catalog import filter_non_null_ids
from reelmill.operators.credits import cast_names
from reelmill.operators.joins import salted_join, tiled_join
from reelmill.parallel import run_concurrently
from reelmill.sources.scratch import materialize

DIRECTOR_JOB = "Director"


def summarize_careers(movies: DataFrame) -> DataFrame:
    """Return each actor's movie and lead role counts, first and last year, and longest gap between active years."""
    movies = filter_non_null_ids(movies)
    release_years = movies.groupBy("id").agg(
        F.year(F.min("release_date")).alias("year")
    )
    roles = (
        movies.select(
            "id", posexplode("cast_list.original_name").alias("index", "actor")
        )
        .dropna()
        .groupBy("id", "actor")
        .agg((F.min("index") == 0).alias("is_lead"))
    )
    # collect_set is safe here: the set of distinct years stays small regardless of an actor's movie count.
    actor_stats = (
        salted_join(roles, release_years, ["id"], skew_from=cast_names(movies, "id"))
        .groupBy("actor")
        .agg(
            count("*").alias("movies"),
            count_if("is_lead").alias("lead_roles"),
            sort_array(collect_set("year")).alias("years"),
        )
    )
    year_gaps = transform("years", lambda year, index: year - get("years", index - 1))
    return actor_stats.withColumns(
        {
            "first_year": array_min("years"),
            "last_year": array_max("years"),
            "longest_gap": array_max(year_gaps),
        }
    ).drop("years")


def find_frequent_collaborators(movies: DataFrame) -> DataFrame:
    """Find director-actor pairs with at least two movies in common, and their share of the director's movies.

    Every such pair shares a movie other than the director's largest by cast size. Candidate pairs are generated
    only from those other movies, and the largest is checked with a lookup join afterwards. This avoids a join
    explosion on a skewed id with a very large cast and crew.
    """
    movies = filter_non_null_ids(movies)
    crew = movies.select("id", inline("crew_list")).filter(col("job") == DIRECTOR_JOB)
    movie_actors, movie_directors = run_concurrently(
        movies.sparkSession,
        lambda: materialize(cast_names(movies, "id").dropna().distinct()),
        lambda: materialize(
            crew.select("id", col("original_name").alias("director"))
            .dropna()
            .distinct()
        ),
    )
    director_stats = (
        salted_join(movie_directors, movie_actors.groupBy("id").count(), ["id"], "left")
        .groupBy("director")
        .agg(
            count("*").alias("all_movies"),
            max_by("id", struct("count", "id")).alias("largest"),
        )
        .filter(col("all_movies") > 1)
    )
    other_movies = materialize(
        salted_join(movie_directors, director_stats, ["director"]).filter(
            col("id") != col("largest")
        )
    )
    candidate_pairs = materialize(
        tiled_join(other_movies, movie_actors, ["id"])
        .filter(col("director") != col("actor"))
        .groupBy("director", "all_movies", "largest", "actor")
        .count()
    )
    cast_lookup = movie_actors.select(
        col("id").alias("largest"), "actor", lit(1).alias("in_largest")
    )
    return (
        salted_join(candidate_pairs, cast_lookup, ["largest", "actor"], "left")
        .withColumn("movies", col("count") + coalesce("in_largest", lit(0)))
        .filter(col("movies") > 1)
        .select(
            "director",
            "actor",
            "movies",
            (col("movies") / col("all_movies")).alias("director_share"),
        )
    )
