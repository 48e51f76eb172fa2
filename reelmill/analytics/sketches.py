"""Approximate aggregations using fixed-size sketches, for groups too large to sort or fit in memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)
from pyspark.sql.types import BinaryType

from reelmill.operators.credits import cast_names
from reelmill.operators.listings import entries, page_failed, select_entry_fields
from reelmill.schemas import INT, TEXT, build_struct
from reelmill.sources.versioned import VersionedTable

# A sketch retains the 2^13 smallest hashes: exact up to that many distinct names, with a 1.1% standard error beyond.
SKETCH_LG_ENTRIES = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_GROUP_COLUMNS = ("original_language", "release_year")


class ActorSketchStore:
    """Theta sketches of distinct actors per language and release year, stored at `path`.

    A sketch depends only on the set of names, so batches can overlap or be replayed and totals never double-count.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_struct(
            original_language=TEXT, release_year=INT, sketch=BinaryType()
        )
        self.table = VersionedTable(spark, path, schema)

    def add(self, movies: DataFrame) -> None:
        """Merge the actors from a batch of movies into the stored sketches."""
        actor_names = cast_names(
            movies, "original_language", year("release_date").alias("release_year")
        ).dropna()
        # Hash the names first, because the sketch would otherwise ignore empty strings.
        sketch = theta_sketch_agg(xxhash64("actor"), SKETCH_LG_ENTRIES)
        sketches = (
            actor_names.groupBy(*_GROUP_COLUMNS)
            .agg(sketch.alias("sketch"))
            .union(self.table.read())
        )
        merged_sketch = theta_union_agg("sketch", SKETCH_LG_ENTRIES)
        self.table.replace(
            sketches.groupBy(*_GROUP_COLUMNS).agg(merged_sketch.alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct actors per language and year, per language (null year) and overall (both null)."""
        actor_count = theta_sketch_estimate(
            theta_union_agg("sketch", SKETCH_LG_ENTRIES)
        )
        return (
            self.table.read().rollup(*_GROUP_COLUMNS).agg(actor_count.alias("actors"))
        )


def compute_popularity_quantiles(pages: DataFrame) -> DataFrame:
    """Compute the entry count and approximate popularity quantiles per run date and original language."""
    projected_pages = select_entry_fields(
        pages.filter(~page_failed()), ["original_language", "popularity"]
    )
    page_entries = entries(
        projected_pages.select("fetch_id", "run_date", "results").dropDuplicates(
            ["fetch_id"]
        )
    )
    quantiles = percentile_approx(
        "popularity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Spark orders NaN above infinity, so this single comparison filters out both.
    finite_entries = page_entries.filter(F.abs("popularity") < float("inf"))
    return finite_entries.groupBy("run_date", "original_language").agg(
        count("*").alias("entries"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
