"""Predict a movie's rating from its genres, language, release decade and credits."""

import datetime
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    sqrt,
    when,
    year,
)

from reelmill.analytics.catalog import created_before, filter_non_null_ids, is_rated
from reelmill.analytics.people import DIRECTOR_JOB
from reelmill.operators.joins import salted_join
from reelmill.schemas import DOUBLE, TEXT, build_struct
from reelmill.sources import files
from reelmill.sources.scratch import materialize

FEATURE_GROUPS = (
    "main_genre",
    "genre",
    "language",
    "decade",
    "director",
    "crew",
    "actor",
)

# Pseudo-count that shrinks each feature's mean rating toward the global mean.
SHRINKAGE = 3.0
RIDGE_PENALTY = 1.0

_FEATURE_KEY = ["family", "value"]
_EFFECT_SCHEMA = build_struct(family=TEXT, value=TEXT, effect=DOUBLE)


def build_rating_dataset(
    movies: DataFrame, cutoff: datetime.date | None = None, min_votes: int = 10
) -> DataFrame:
    """Return one row per movie with a nullable `actual_rating` and a `training` flag (rated, older than `cutoff`)."""
    rating = F.max(when(is_rated(min_votes), col("vote_average")))
    is_training = bool_or(created_before(cutoff)) & rating.isNotNull()
    return (
        filter_non_null_ids(movies)
        .groupBy("id")
        .agg(rating.alias("actual_rating"), is_training.alias("training"))
    )


def extract_movie_features(movies: DataFrame) -> DataFrame:
    """Return the distinct (id, family, value) features used for prediction. Votes and popularity are excluded."""

    def crew_names(is_director: bool) -> Column:
        members = F.filter(
            "crew_list",
            lambda member: member["job"].eqNullSafe(DIRECTOR_JOB) == is_director,
        )
        return members["original_name"]

    exprs = {
        "main_genre": array(get(array_compact("genre_ids"), 0).cast("string")),
        "genre": col("genre_ids").cast("array<string>"),
        "language": array("original_language"),
        "decade": array(floor(year("release_date") / 10).cast("string")),
        "director": crew_names(is_director=True),
        "crew": crew_names(is_director=False),
        "actor": col("cast_list.original_name"),
    }
    wide_df = filter_non_null_ids(movies).select(
        "id", *(exprs[group].alias(group) for group in FEATURE_GROUPS)
    )
    long_df = wide_df.unpivot("id", FEATURE_GROUPS, "family", "values")
    return (
        long_df.select("id", "family", explode("values").alias("value"))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class RatingModel:
    """Additive rating model: the global `mean` plus the average of a movie's `effects` in each feature group.

    Every credited person has an effect, so the effects are stored as a DataFrame and applied with a join.
    """

    mean: float
    effects: DataFrame

    @classmethod
    def train(cls, features: DataFrame, train_df: DataFrame) -> "RatingModel":
        """Target-encode each feature with shrinkage, then fit the feature group weights by ridge regression.

        The weights are fitted on leave-one-out encodings to avoid target leakage. Otherwise a director with one
        movie would appear to predict its rating perfectly.
        """
        mean = train_df.agg(avg("actual_rating")).first()[0]
        if mean is None:
            raise ValueError("there are no training movies")
        residuals = train_df.select("id", (col("actual_rating") - mean).alias("offset"))
        examples = salted_join(features, residuals, ["id"])
        aggregations = F.sum("offset").alias("total"), count("*").alias("movies")
        feature_stats = materialize(examples.groupBy(*_FEATURE_KEY).agg(*aggregations))

        leave_one_out_mean = (col("total") - col("offset")) / (
            col("movies") - 1 + SHRINKAGE
        )
        examples_with_stats = salted_join(
            examples, feature_stats, _FEATURE_KEY, skew_from=features
        )
        design_matrix = examples_with_stats.groupBy("id", "offset").agg(
            *_feature_group_means(leave_one_out_mean)
        )
        weights = map_from_arrays(
            lit(list(FEATURE_GROUPS)), lit(_fit_ridge_weights(design_matrix))
        )
        effect = weights[col("family")] * col("total") / (col("movies") + SHRINKAGE)
        return cls(mean, feature_stats.select(*_FEATURE_KEY, effect.alias("effect")))

    def save(self, path: str) -> None:
        self.effects.write.parquet(f"{path}/effects")
        files.create_json(
            self.effects.sparkSession, f"{path}/model.json", {"mean": self.mean}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        mean = files.read_json(spark, f"{path}/model.json")["mean"]
        return cls(mean, spark.read.schema(_EFFECT_SCHEMA).parquet(f"{path}/effects"))

    def predict(self, features: DataFrame, movies: DataFrame) -> DataFrame:
        """Add `predicted_rating` to `movies` (one row per id). Movies with no known features get the global mean."""
        movie_features = salted_join(features, movies.select("id"), ["id"], "left_semi")
        effects = salted_join(
            movie_features, self.effects, _FEATURE_KEY, skew_from=features
        )
        group_effects = effects.groupBy("id").agg(*_feature_group_means(col("effect")))
        rating = sum(
            (coalesce(group, lit(0.0)) for group in FEATURE_GROUPS), lit(self.mean)
        )
        # Round off floating-point noise caused by Spark's nondeterministic summation order.
        clipped = F.round(least(greatest(rating, lit(0.0)), lit(10.0)), 6)
        return movies.join(group_effects, "id", "left").select(
            *movies.columns, clipped.alias("predicted_rating")
        )

    def errors(self, predictions: DataFrame) -> dict:
        """Return the RMSE of the model and of a baseline that always predicts the training mean."""
        estimates = {"model": col("predicted_rating"), "baseline": lit(self.mean)}
        errors = [
            sqrt(avg((pred - col("actual_rating")) ** 2)).alias(name)
            for name, pred in estimates.items()
        ]
        return predictions.agg(*errors).first().asDict()


def _feature_group_means(value: Column) -> list[Column]:
    means = (avg(when(col("family") == group, value)) for group in FEATURE_GROUPS)
    return [
        coalesce(mean, lit(0.0)).alias(group)
        for group, mean in zip(FEATURE_GROUPS, means)
    ]


def _fit_ridge_weights(design_matrix: DataFrame) -> list[float]:
    """Aggregate the normal equations (one row per feature group) in Spark and solve them on the driver."""
    rows = [
        ", ".join(f"sum({left} * `{right}`)" for right in (*FEATURE_GROUPS, "offset"))
        for left in FEATURE_GROUPS
    ]
    sums = np.array(
        design_matrix.selectExpr(*(f"array({row})" for row in rows)).first()
    )
    return np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(FEATURE_GROUPS)), sums[:, -1]
    ).tolist()
