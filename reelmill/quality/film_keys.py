"""Canonical film ids, so that reports do not double-count a film entered under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from reelmill.graph.communities import find_component_roots
from reelmill.operators.joins import salted_join
from reelmill.quality.identity_audits import find_duplicate_movies


def assign_canonical_film_ids(movies: DataFrame) -> DataFrame:
    """Map each id to its film's minimum id (`film_id`) and id count (`ids`).

    Duplicates are resolved transitively: if one row of an id matches a second id and another row matches a third,
    all three belong to the same film.
    """
    roots = find_component_roots(
        find_duplicate_movies(movies).selectExpr("id AS node", "canonical_id AS other")
    )
    films = roots.groupBy("root").agg(
        F.min("node").alias("film_id"), count("*").alias("ids")
    )
    id_mapping = salted_join(roots, films, ["root"]).withColumnRenamed("node", "id")
    mapped = movies.select("id").dropna().distinct().join(id_mapping, "id", "left")
    return mapped.select(
        "id",
        coalesce("film_id", "id").alias("film_id"),
        coalesce("ids", lit(1)).alias("ids"),
    )
