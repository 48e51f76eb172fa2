"""Predict a movie's genre from its overview with a bag-of-words naive Bayes classifier."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    avg,
    bool_or,
    col,
    collect_set,
    explode,
    explode_outer,
    isnotnull,
    lit,
    nullif,
    size,
    when,
)

from reelmill.analytics.catalog import created_before, filter_non_null_ids
from reelmill.functions.nested import has_items

# With feature hashing, model size depends only on this and the number of genres, not on catalogue size.
NUM_HASH_FEATURES = 2**16
MAX_GENRES = 256


def build_genre_dataset(
    movies: DataFrame, cutoff: datetime.date | None = None
) -> DataFrame:
    """Return one row per movie with an overview: its minimum `overview`, all its `genres`, and a `training` flag.

    Training movies have a genre and were created before `cutoff`, if one is given.
    """
    movie_genres = filter_non_null_ids(movies).select(
        "id", "overview", "created_at", explode_outer("genre_ids").alias("genre")
    )
    return (
        movie_genres.groupBy("id")
        .agg(
            F.min(nullif("overview", lit(""))).alias("overview"),
            collect_set("genre").alias("genres"),
            bool_or(created_before(cutoff)).alias("training"),
        )
        .filter(isnotnull("overview"))
        .withColumn("training", col("training") & has_items("genres"))
    )


def rank_genres_by_frequency(training: DataFrame) -> list[int]:
    """Return the genre ids in the training set, most frequent first. Raise if there are more than `MAX_GENRES`."""
    counts = (
        training.select(explode("genres").alias("genre"))
        .groupBy("genre")
        .count()
        .take(MAX_GENRES + 1)
    )
    if len(counts) > MAX_GENRES:
        raise ValueError(
            f"the movies have more than {MAX_GENRES} genre ids, which suggests damaged data"
        )
    return [
        row["genre"]
        for row in sorted(counts, key=lambda row: (-row["count"], row["genre"]))
    ]


def train_genre_model(training: DataFrame, genres: list[int]) -> PipelineModel:
    """Fit the genre classifier, splitting each movie's sample weight evenly across its genres.

    The model can be persisted with `save` and restored with `PipelineModel.load`.
    """
    if not genres:
        raise ValueError("there are no training movies")
    examples = training.select(
        "overview",
        (1 / size("genres")).alias("weight"),
        explode("genres").alias("genre"),
    )
    label = array_position(lit(genres).cast("array<bigint>"), col("genre")) - 1
    stages = [
        RegexTokenizer(
            inputCol="overview", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight", smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="proposed",
            labels=[str(genre) for genre in genres],
        ),
    ]
    return Pipeline(stages=stages).fit(examples.withColumn("label", label))


def predict_top_genre(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Predict each movie's most likely `genre_id` and flag whether it is `correct` (null for unlabelled movies)."""
    genre = col("proposed").cast("bigint")
    is_correct = when(has_items("genres"), array_contains("genres", genre))
    return model.transform(dataset).select(
        "id", genre.alias("genre_id"), is_correct.alias("correct"), "genres"
    )


def compute_genre_accuracy(predictions: DataFrame, most_frequent_genre: int) -> dict:
    """Return the accuracy of the model and of a baseline that always predicts the most frequent genre."""
    baseline = array_contains("genres", lit(most_frequent_genre).cast("bigint"))
    metrics = avg(col("correct").cast("int")).alias("model"), avg(
        baseline.cast("int")
    ).alias("baseline")
    return predictions.filter(isnotnull("correct")).agg(*metrics).first().asDict()
