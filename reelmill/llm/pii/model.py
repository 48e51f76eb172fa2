"""Gradient-boosted tree classifier for PII candidates, trained with Spark ML and evaluated as an SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from reelmill.llm.pii.candidates import find_candidates
from reelmill.llm.pii.features import features_of
from reelmill.llm.words import text_or_empty
from reelmill.sources import files
from reelmill.sources.scratch import MaterializedStep, materialize

# Labelled documents are split into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Span classifier. `margin` is SQL summing the trees over `features`; Platt scaling maps it to a probability."""

    margin: str
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features_col: str) -> Column:
        """Return a probability for each feature array in the named column."""
        return expr(
            f"transform({features_col}, features -> {_logistic_sql(self.margin, self.slope, self.intercept)})"
        )

    def selects(self, kind: Column, probability: Column) -> Column:
        """Return whether the probability meets the threshold for `kind`. Kinds without one are never selected."""
        conditions = [
            when(kind == name, probability >= threshold)
            for name, threshold in self.thresholds.items()
        ]
        return coalesce(*conditions, lit(False))

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanModel":
        return cls(**files.read_json(spark, path))


def fit_span_model(
    labelled_df: DataFrame,
    max_documents: int = 20_000,
    min_precision: float = 0.98,
    num_trees: int = 20,
    max_depth: int = 5,
) -> SpanModel:
    """Train on up to `max_documents` hash-sampled rows with `text` and ground-truth `spans` (kind, start, end).

    Each kind's threshold is the lowest probability, no less than 0.5, at which its holdout candidates still meet
    `min_precision`. Null texts and null span arrays are treated as empty.
    """
    candidates = MaterializedStep(
        _label_candidates(labelled_df, max_documents).coalesce(1),
        groups=bit_count(bit_or(expr("shiftleft(1, 2 * int(held_back) + int(label))"))),
    )
    if candidates.measures["groups"] != 4:
        raise ValueError(
            "too few labelled documents: both folds need true and false candidates"
        )
    train_df = candidates.rows.filter("NOT held_back").select(
        "label", array_to_vector("features").alias("features")
    )
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        checkpointInterval=-1,
        seed=0,
    ).fit(train_df)
    margin = " + ".join(
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )

    holdout_df = materialize(
        candidates.rows.filter("held_back").selectExpr(
            "kind", "label", f"{margin} AS margin"
        )
    )
    margins_df = holdout_df.withColumn("features", array_to_vector(array("margin")))
    calibrator = LogisticRegression(regParam=1e-3, maxIter=15).fit(margins_df)
    slope = float(calibrator.coefficients[0])
    intercept = float(calibrator.intercept)
    calibrated_df = holdout_df.withColumn(
        "probability", expr(_logistic_sql("margin", slope, intercept))
    )
    return SpanModel(
        margin, slope, intercept, _select_thresholds(calibrated_df, min_precision)
    )


def _label_candidates(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Label a candidate as positive if it lies within a ground-truth span of the same kind."""
    texts_df = labelled_df.select(
        text_or_empty().alias("text"), "spans", xxhash64("text").alias("lot")
    )
    sample_df = materialize(texts_df.orderBy("lot").limit(max_documents))
    candidate = col("candidate")

    def matches_candidate(true_span: Column) -> Column:
        is_contained = (true_span["start"] <= candidate["start"]) & (
            candidate["end"] <= true_span["end"]
        )
        return is_contained & (true_span["kind"] == candidate["kind"])

    return sample_df.select(
        "spans", "lot", explode(find_candidates(col("text"))).alias("candidate")
    ).select(
        "candidate.kind",
        coalesce(exists("spans", matches_candidate), lit(False))
        .cast("double")
        .alias("label"),
        features_of(candidate).alias("features"),
        (pmod("lot", lit(_CALIBRATION_FOLDS)) == 0).alias("held_back"),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a tree's debug string to SQL.

    Spark prints trees depth first: "If (test)", left subtree, "Else (...)", right subtree. A leaf is "Predict: value".
    """
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"({line.removeprefix('Predict: ')}D)"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _logistic_sql(margin: str, slope: float, intercept: float) -> str:
    return f"1 / (1 + exp(-({slope!r}D * ({margin}) + {intercept!r}D)))"


def _select_thresholds(
    calibrated_df: DataFrame, min_precision: float
) -> dict[str, float]:
    counts_df = calibrated_df.groupBy("kind", "probability").agg(
        F.sum("label").alias("true"), count("*").alias("all")
    )
    window = Window.partitionBy("kind").orderBy(desc("probability"))
    # Place the threshold halfway to the next lower probability to avoid overfitting to the examples.
    threshold = greatest(
        (col("probability") + lead("probability", 1, 0.0).over(window)) / 2, lit(0.5)
    )
    precision = F.sum("true").over(window) / F.sum("all").over(window)
    thresholds_df = counts_df.select(
        "kind", threshold.alias("cut"), precision.alias("precision")
    ).filter(col("precision") >= min_precision)
    return dict(sorted(thresholds_df.groupBy("kind").agg(F.min("cut")).collect()))
