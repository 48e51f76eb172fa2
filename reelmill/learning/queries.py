"""Queries that run the models over a directory of tables. Each logs its metrics against a baseline, if it has one."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from reelmill.learning.embeddings import compute_node_embeddings
from reelmill.learning.genres import (
    build_genre_dataset,
    compute_genre_accuracy,
    rank_genres_by_frequency,
    predict_top_genre,
    train_genre_model,
)
from reelmill.learning.identities import person_nodes, resolve_casts
from reelmill.learning.plots import similar_plots
from reelmill.learning.ratings import (
    RatingModel,
    extract_movie_features,
    build_rating_dataset,
)
from reelmill.operators.columns import empty_dataframe
from reelmill.operators.joins import salted_join
from reelmill.parallel import run_concurrently
from reelmill.schemas import BOOLEAN, DOUBLE, LONG, build_struct
from reelmill.sources.scratch import MaterializedStep, materialize, scratch_path
from reelmill.sources.tables import read_table, read_tables
from reelmill.sources.trial import write_temp_table

log = logging.getLogger(__name__)

# Movies created before this date are used for training; later ones are scored.
DEFAULT_CUTOFF = datetime.date(2023, 11, 1)


def predict_movie_genres(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a genre model on the overviews of movies created before `cutoff`, then score all other movies."""
    dataset = materialize(
        build_genre_dataset(read_table(spark, data_dir, "warehouse_movies"), cutoff)
    )
    training = dataset.filter("training")
    genres = rank_genres_by_frequency(training)
    if not genres:
        return empty_dataframe(
            spark, build_struct(id=LONG, genre_id=LONG, correct=BOOLEAN)
        )
    model = train_genre_model(training, genres)
    path = scratch_path(spark, "genre-model")
    predictions, _ = run_concurrently(
        spark,
        lambda: materialize(predict_top_genre(model, dataset.filter("not training"))),
        lambda: model.save(path),
    )
    log.info(
        "genre model saved to %s; share correct: %s",
        path,
        compute_genre_accuracy(predictions, genres[0]),
    )
    return predictions.drop("genres")


def predict_movie_rating(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a rating model on movies created before `cutoff` with enough votes, then score all other movies."""
    movies = read_table(spark, data_dir, "warehouse_movies")
    dataset, features = run_concurrently(
        spark,
        lambda: MaterializedStep(
            build_rating_dataset(movies, cutoff), training=count_if("training")
        ),
        lambda: materialize(extract_movie_features(movies)),
    )
    if not dataset.measures["training"]:
        return empty_dataframe(
            spark, build_struct(id=LONG, actual_rating=DOUBLE, predicted_rating=DOUBLE)
        )
    path = scratch_path(spark, "rating-model")
    RatingModel.train(features, dataset.rows.filter("training")).save(path)
    model = RatingModel.load(spark, path)
    predictions = materialize(
        model.predict(features, dataset.rows.filter("not training").drop("training"))
    )
    log.info(
        "rating model saved to %s; root mean squared error: %s",
        path,
        model.errors(predictions),
    )
    return predictions


def recommend_movies_by_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top five recommendations for each movie, ranked by overview similarity."""
    return write_temp_table(
        similar_plots(read_table(spark, data_dir, "warehouse_movies")), "similar-plots"
    )


def resolve_actor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every name in the warehouse's casts to a person, and write one node per person."""
    resolved = write_temp_table(
        resolve_casts(
            *read_tables(spark, data_dir, "warehouse_movies", "credit_responses")
        ),
        "roles",
    )
    people = write_temp_table(person_nodes(resolved), "people").select(
        "person", col("name").alias("person_name")
    )
    return salted_join(resolved, people, ["person"]).select(
        *resolved.columns, "person_name"
    )
