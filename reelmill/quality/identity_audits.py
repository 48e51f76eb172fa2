"""Audits of names and titles as natural keys: collisions between entities, and multiple keys for one entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    min_by,
    struct,
)

from reelmill.functions.nested import zip_fields
from reelmill.functions.text import normal_form
from reelmill.operators.credits import answered, cast_names
from reelmill.operators.joins import salted_join, prefilter
from reelmill.sources.scratch import materialize


def shared_titles(movies: DataFrame) -> DataFrame:
    """Find titles shared by multiple ids, and count the credits lost when their casts are merged."""
    movies = movies.dropna(subset=["id", "title"])
    colliding_titles = materialize(
        movies.groupBy("title")
        .agg(count_distinct("id").alias("movies"), F.min("id").alias("least_id"))
        .filter(col("movies") > 1)
    )
    cast_stats = (
        cast_names(prefilter(movies, colliding_titles.select("title")), "title", "id")
        .dropna()
        .groupBy("title", "actor")
        .agg(count_distinct("id").alias("ids"))
        .groupBy("title")
        .agg(
            count("*").alias("actors"),
            count_if(col("ids") > 1).alias("shared_actors"),
            F.sum(col("ids") - 1).alias("lost_credits"),
        )
    )
    return colliding_titles.join(cast_stats, "title", "left").fillna(0)


def find_namesakes(responses: DataFrame) -> DataFrame:
    """Find actor names shared by multiple person ids, which the graph would merge into one node."""
    return (
        answered(responses)
        .select(
            "movie_id", inline(zip_fields("cast_list", ["person_id", "original_name"]))
        )
        .dropna()
        .groupBy(col("original_name").alias("actor"))
        .agg(
            count_distinct("person_id").alias("people"),
            F.min("person_id").alias("least_person_id"),
            count_distinct("movie_id").alias("movies"),
        )
        .filter(col("people") > 1)
    )


def find_name_variants(cast_rows: DataFrame) -> DataFrame:
    """Map names that differ only in case, whitespace or Unicode form to the spelling used in the most titles."""
    spellings = materialize(
        cast_rows.filter(isnotnull("actor"))
        .groupBy("actor")
        .agg(count_distinct("title").alias("titles"))
        .withColumn("normal_form", normal_form(col("actor")))
        .filter(col("normal_form") != "")
    )
    preferred = min_by("actor", struct(-col("titles"), "actor")).alias("preferred")
    name_groups = spellings.groupBy("normal_form").agg(
        preferred, count("*").alias("spellings")
    )
    variants = salted_join(
        spellings, name_groups.filter(col("spellings") > 1), ["normal_form"]
    )
    return variants.select("actor", "normal_form", "titles", "preferred")


def find_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Find ids that share a normalised original title and release date, and map each to its group's minimum id."""
    match_keys = ["normal_title", "release_day"]
    normalised = materialize(
        movies.dropna(subset=["id", "original_title", "release_date"])
        .select(
            normal_form(col("original_title")).alias("normal_title"),
            col("release_date").cast("date").alias("release_day"),
            "id",
        )
        .filter(col("normal_title") != "")
        .distinct()
    )
    groups = normalised.groupBy(*match_keys).agg(
        F.min("id").alias("canonical_id"), count("*").alias("group_size")
    )
    return salted_join(normalised, groups.filter(col("group_size") > 1), match_keys)
