"""Change tracking for movies: title and release date history, and a cast change feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    transform,
)

from reelmill.operators.credits import answered
from reelmill.operators.joins import salted_join
from reelmill.operators.listings import listings, get_latest_listings
from reelmill.operators.ranking import with_lag
from reelmill.schemas import DATE, INT, LONG, TEXT, build_struct
from reelmill.sources.versioned import VersionedTable

_DAILY_VALUES_SCHEMA = build_struct(
    id=LONG, run_date=DATE, fetch_id=LONG, slot=INT, title=TEXT, release_date=TEXT
)
_VERSION_SCHEMA = build_struct(
    id=LONG,
    version_no=INT,
    title=TEXT,
    release_date_text=TEXT,
    valid_from=DATE,
    valid_to=DATE,
)


class AttributeHistory:
    """SCD Type 2 history of each movie's title and announced release date, stored under `path`.

    Daily snapshots are stored alongside the versions, so dates can be loaded out of order or reprocessed, and a
    late-arriving page splits or merges versions exactly as a full rebuild would.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = VersionedTable(spark, f"{path}/days", _DAILY_VALUES_SCHEMA)
        self.versions = VersionedTable(spark, f"{path}/versions", _VERSION_SCHEMA)

    def add(self, pages: DataFrame) -> None:
        """Ingest a batch of pages and rebuild the versions of only the affected movies."""
        previous_version = self.days.version
        self.days.append(
            _deduplicate_daily_listings(
                listings(pages, ["title", "release_date"]).select(
                    *_DAILY_VALUES_SCHEMA.names
                )
            )
        )
        new_rows = self.days.read_since(previous_version)
        affected_ids = new_rows.select("id").distinct()
        existing_rows = salted_join(
            self.days.read(previous_version), affected_ids, ["id"], "left_semi"
        )
        unchanged = self.versions.read().join(affected_ids, "id", "left_anti")
        self.versions.replace(
            unchanged.unionByName(
                _build_versions(
                    _deduplicate_daily_listings(existing_rows.unionByName(new_rows))
                )
            )
        )


def _deduplicate_daily_listings(movie_listings: DataFrame) -> DataFrame:
    return get_latest_listings(movie_listings, ["id", "run_date"])


def _build_versions(snapshots: DataFrame) -> DataFrame:
    # Each movie has at most one row per day here, which bounds the size of its window partition.
    movie_window = Window.partitionBy("id").orderBy("run_date")
    attributes = struct("title", "release_date")
    changes = snapshots.withColumn(
        "same", attributes.eqNullSafe(lag(attributes).over(movie_window))
    ).filter(~col("same"))
    return changes.select(
        "id",
        row_number().over(movie_window).alias("version_no"),
        "title",
        col("release_date").alias("release_date_text"),
        col("run_date").alias("valid_from"),
        lead("run_date").over(movie_window).alias("valid_to"),
    )


def build_cast_change_feed(responses: DataFrame) -> DataFrame:
    """Return the actors added or removed in each credits response relative to the movie's previous response."""
    actor_names = coalesce(array_compact("cast_list.original_name"), array())
    casts = (
        answered(responses)
        .select("movie_id", "fetch_id", "fetched_at", actor_names.alias("now"))
        .distinct()
    )

    def diff_casts(left_col: str, right_col: str, change_type: str) -> Column:
        return transform(
            array_except(left_col, right_col),
            lambda name: struct(name.alias("actor"), lit(change_type).alias("change")),
        )

    changes = concat(
        diff_casts("now", "before", "added"), diff_casts("before", "now", "removed")
    )
    casts_with_previous = with_lag(casts, ["movie_id"], ["fetch_id"], "now", "before")
    return casts_with_previous.select(
        "movie_id", "fetch_id", inline(changes), "fetched_at"
    )
