"""Entity resolution for the warehouse's cast names, using credits that have person ids.

Names are normalized before matching, and a person matches on both the native and the Latin spelling. The first
applicable method is used:

- `same_movie`: the person appears in the movie's own credits.
- `only_bearer`: exactly one known person has the name.
- `colleagues`: among several candidates, choose the one credited with the most members of this cast.
- `busiest_bearer`: without such evidence, choose the candidate with the most movies.
- `unknown`: no known person has the name. All its spellings resolve to one person.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from reelmill.functions.nested import zip_fields
from reelmill.functions.text import normal_form
from reelmill.operators.credits import answered
from reelmill.operators.dedup import first_per_key
from reelmill.operators.joins import salted_join, tiled_join
from reelmill.parallel import run_concurrently
from reelmill.sources.scratch import materialize

_MENTION_KEY = ["movie", "form"]


def resolve_casts(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per id, title and non-blank `actor`, with its `person` key, `person_id` if known, and `method`."""
    credits, mentions = run_concurrently(
        movies.sparkSession,
        lambda: materialize(_extract_credits(responses)),
        lambda: materialize(_extract_mentions(movies)),
    )
    identified_credits = credits.filter(isnotnull("person_id"))
    candidates = identified_credits.groupBy("form", "person_id").agg(
        count_distinct("id").alias("movies")
    )
    name_stats = materialize(
        candidates.groupBy("form").agg(
            count("*").alias("bearers"),
            min_by("person_id", struct(-col("movies"), "person_id")).alias("busiest"),
        )
    )
    movie_matches = identified_credits.groupBy("id", "form").agg(
        F.min("person_id").alias("credited")
    )
    colleague_matches = _disambiguate_by_colleagues(
        mentions, credits, name_stats.filter(col("bearers") > 1).select("form")
    )

    enriched = mentions.drop("cast").distinct()
    for lookup, join_keys in (
        (name_stats, ["form"]),
        (movie_matches, ["id", "form"]),
        (colleague_matches, _MENTION_KEY),
    ):
        enriched = salted_join(enriched, lookup, join_keys, "left", skew_from=mentions)
    person_id = coalesce("credited", "familiar", "busiest")
    method = (
        when(isnotnull("credited"), "same_movie")
        .when(col("bearers") == 1, "only_bearer")
        .when(isnotnull("familiar"), "colleagues")
        .when(isnotnull("busiest"), "busiest_bearer")
        .otherwise("unknown")
    )
    person_key = coalesce(
        concat(lit("id:"), person_id.cast("string")), concat(lit("name:"), "form")
    )
    resolution_columns = (
        person_key.alias("person"),
        person_id.alias("person_id"),
        method.alias("method"),
    )
    return enriched.select("id", "movie.title", "actor", *resolution_columns)


def person_nodes(resolved: DataFrame) -> DataFrame:
    """Return one node per person, named with the most frequent spelling in the casts."""
    spelling_counts = resolved.groupBy(
        "person", "person_id", col("actor").alias("name")
    ).count()
    return first_per_key(spelling_counts, ["person"], [-col("count"), "name"]).drop(
        "count"
    )


def _extract_credits(responses: DataFrame) -> DataFrame:
    """Return (id, cast, person_id, form) per spelling of each credited person. `cast` identifies the credit list."""
    members = zip_fields("cast_list", ["person_id", "original_name", "name"])
    # Most responses for a movie repeat the same cast, so deduplicate to shrink hot keys before processing any text.
    casts = (
        answered(responses)
        .select(col("movie_id").alias("id"), members.alias("members"))
        .distinct()
    )
    people = casts.select(
        "id", xxhash64("id", "members").alias("cast"), inline("members")
    )
    spellings = people.withColumn(
        "spelling", explode(array_distinct(array("original_name", "name")))
    )
    return _with_normalized_name(spellings, "spelling").select(
        "id", "cast", "person_id", "form"
    )


def _extract_mentions(movies: DataFrame) -> DataFrame:
    """Return (id, movie, cast, actor, form). `movie` is a struct, making it a null-safe join key for id and title."""
    casts = movies.select(
        "id", "title", col("cast_list.original_name").alias("names")
    ).distinct()
    movie_key = struct("id", "title")
    mentions = casts.select(
        "id",
        movie_key.alias("movie"),
        xxhash64(movie_key, "names").alias("cast"),
        explode("names"),
    )
    return _with_normalized_name(mentions.withColumnRenamed("col", "actor"), "actor")


def _with_normalized_name(df: DataFrame, name_column: str) -> DataFrame:
    return df.withColumn("form", normal_form(col(name_column))).filter(
        col("form") != ""
    )


def _disambiguate_by_colleagues(
    mentions: DataFrame, credits: DataFrame, ambiguous_names: DataFrame
) -> DataFrame:
    """Resolve each ambiguous mention to the candidate (`familiar`) who has worked with the most other cast members.

    Mentions and candidates are joined on a shared colleague, which avoids a cross product for each name.
    """

    def with_colleagues(df: DataFrame, key_column: str) -> DataFrame:
        ambiguous = salted_join(
            df.filter(isnotnull(key_column)), ambiguous_names, ["form"], "left_semi"
        )
        cast_pairs = tiled_join(
            ambiguous, df.select("cast", col("form").alias("colleague")), ["cast"]
        )
        return materialize(
            cast_pairs.filter("colleague != form")
            .select(key_column, "form", "colleague")
            .distinct()
        )

    mention_colleagues, credit_colleagues = run_concurrently(
        mentions.sparkSession,
        lambda: with_colleagues(mentions, "movie"),
        lambda: with_colleagues(credits, "person_id"),
    )
    matches = tiled_join(mention_colleagues, credit_colleagues, ["form", "colleague"])
    votes = matches.groupBy(*_MENTION_KEY, col("person_id").alias("familiar")).count()
    return materialize(
        first_per_key(votes, _MENTION_KEY, [-col("count"), "familiar"]).drop("count")
    )
