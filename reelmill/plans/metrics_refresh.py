"""Refresh popularity and vote metrics in the warehouse. The harvest only records each movie's initial values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from reelmill.functions.dates import parse_day
from reelmill.operators.columns import conform_allow_missing
from reelmill.operators.joins import salted_join
from reelmill.operators.listings import (
    get_entries_by_position,
    listings,
    get_latest_listings,
)
from reelmill.schemas import MOVIE
from reelmill.sources.scratch import materialize
from reelmill.sources.warehouse import Warehouse

METRICS = ("popularity", "vote_average", "vote_count")


def refresh_metrics(
    movies: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Upsert each id's latest listing into `movies` (usually the current warehouse rows) and publish the result.

    Existing ids are updated with the listing's non-null metrics, new ids are inserted without credits, and
    `withdrawn` ids are skipped. Returns each upserted id with its `action`: "updated" or "inserted".
    """
    all_listings = listings(pages, METRICS).select(
        "id", "fetch_id", "slot", "run_date", *METRICS
    )
    latest_listings = get_latest_listings(all_listings, ["id"])
    active_listings = (
        latest_listings
        if withdrawn is None
        else latest_listings.join(withdrawn, "id", "left_anti")
    )
    existing_ids = movies.select("id", lit("updated").alias("action")).distinct()
    upserts = materialize(
        active_listings.join(existing_ids, "id", "left").fillna({"action": "inserted"})
    )

    metric_updates = upserts.filter(col("action") == "updated").select(
        "id", struct(*METRICS).alias("_new")
    )
    updated_movies = salted_join(movies, metric_updates, ["id"], "left").withColumns(
        {name: coalesce(f"_new.{name}", name) for name in METRICS}
    )
    new_entry_positions = upserts.filter(col("action") == "inserted").select(
        "fetch_id", "slot", "run_date"
    )
    new_movies = get_entries_by_position(pages, new_entry_positions).withColumns(
        {
            "created_at": col("run_date").cast("timestamp_ntz"),
            "release_date": parse_day(col("release_date")),
        }
    )
    warehouse.publish(
        updated_movies.select(*MOVIE.names).union(
            conform_allow_missing(new_movies, MOVIE)
        )
    )
    return upserts.select("id", "action")
