"""Recommend movies by the TF-IDF cosine similarity of their overviews. No vote or cast data is required.

Results are exact. Identical vectors are deduplicated before the search, so repeated overviews add no candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from reelmill.functions.text import normal_form
from reelmill.learning.nearest import find_nearest_neighbours
from reelmill.operators.joins import salted_join
from reelmill.operators.ranking import top_k
from reelmill.sources.scratch import MaterializedStep, materialize


def similar_plots(movies: DataFrame, k: int = 5) -> DataFrame:
    """Return (id, place, similar_id, similarity) for the `k` other movies most similar to each movie with an overview.

    Only positive similarities are included, and ties are broken by the lower id.
    """
    vector_columns = ["words", "weights"]
    vectors = materialize(build_word_vectors(movies))
    unique_vectors = materialize(
        vectors.groupBy(*vector_columns).agg(F.min("id").alias("vector"))
    )
    movie_to_vector = materialize(
        salted_join(vectors, unique_vectors, vector_columns).select("id", "vector")
    )

    # Movies with the same vector share a neighbour list. Fetch one extra entry, since self-matches are dropped.
    limit = k + 1
    order_by = [desc("similarity"), "similar_id"]
    lowest_ids = top_k(movie_to_vector, ["vector"], ["id"], limit).selectExpr(
        "vector AS other", "id AS similar_id"
    )
    neighbours = salted_join(
        materialize(find_nearest_neighbours(unique_vectors, limit)),
        lowest_ids,
        ["other"],
    )
    top_neighbours = top_k(neighbours, ["vector"], order_by, limit).select(
        "vector", "similar_id", "similarity"
    )
    ranked = top_k(
        salted_join(movie_to_vector, top_neighbours, ["vector"]).filter(
            "id != similar_id"
        ),
        ["id"],
        order_by,
        k,
    )
    return ranked.select("id", "place", "similar_id", "similarity")


def build_word_vectors(movies: DataFrame) -> DataFrame:
    """Build an L2-normalized TF-IDF vector (id, words, weights) from each movie's minimum overview, rarest word first.

    Words that occur in only one movie contribute to the norm and are then dropped.
    """
    plots = MaterializedStep(
        movies.filter("id IS NOT NULL AND overview != ''")
        .groupBy("id")
        .agg(F.min("overview").alias("plot"))
    )
    word = explode(
        regexp_extract_all(normal_form(col("plot")), lit(r"[\p{L}\p{Nd}]+"), 0)
    ).alias("word")
    term_freqs = materialize(
        plots.rows.select("id", word).groupBy("id", "word").count()
    )
    doc_freqs = (
        term_freqs.groupBy("word")
        .agg(count("*").alias("movies"))
        .filter(col("movies") < plots.count)
    )
    tf_idf = col("count") * log(plots.count / col("movies"))
    entry = struct("movies", xxhash64("word").alias("word"), tf_idf.alias("weight"))
    vectors = (
        salted_join(term_freqs, doc_freqs, ["word"])
        .groupBy("id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    norm = sqrt(aggregate("entries.weight", lit(0.0), lambda acc, x: acc + x * x))
    shared_terms = F.filter("entries", lambda term: term["movies"] > 1)
    weights = zip_with(
        shared_terms["weight"],
        array_repeat(norm, size(shared_terms)),
        lambda x, y: x / y,
    )
    return vectors.select(
        "id", shared_terms["word"].alias("words"), weights.alias("weights")
    ).filter("size(words) > 0")
