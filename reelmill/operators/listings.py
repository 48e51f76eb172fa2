"""Extract movie listings from raw pages of the trending list.

A run is one feed on one run date. A page may have been requested several times, and may have been ingested twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, lit, posexplode, when

from reelmill.functions.nested import select_fields, zip_fields
from reelmill.operators.dedup import last_per_key
from reelmill.operators.joins import salted_join

# Pagination stops at this page, which is fetched but not used.
PAGE_LIMIT = 25

RUN_KEYS = ("feed_id", "run_date")
PAGE_KEYS = (*RUN_KEYS, "page")
HARVEST_ORDER = ("run_date", "feed_id", "page", "slot")


def page_failed() -> Column:
    """Return true for failed pages. The API only flags failures, so a null `success` counts as successful."""
    return col("success").eqNullSafe(False)


def within_page_limit() -> Column:
    return col("page").between(1, PAGE_LIMIT - 1)


def select_entry_fields(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Prune each page's entries to `fields` before any shuffle. Null entries become entries with a null id."""
    return pages.withColumn("results", zip_fields("results", fields))


def select_entry_ids(pages: DataFrame) -> DataFrame:
    """Prune each page's entries to their id, keeping null entries distinct from entries with a null id."""
    return pages.withColumn("results", select_fields("results", ["id"]))


def kept_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the latest response for each page of each run."""
    return last_per_key(pages, PAGE_KEYS, ["fetch_id"])


def used_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages that a harvest reads: from page 1 up to the run's first failure or the page limit."""
    below_limit = pages.filter(col("page") < PAGE_LIMIT).select(
        *PAGE_KEYS, "fetch_id", "success", "results"
    )
    # With one row per page number, the window is bounded by the page limit.
    first_failure = F.min(when(page_failed(), col("page"))).over(
        Window.partitionBy(*RUN_KEYS)
    )
    return (
        kept_pages(below_limit)
        .withColumn("_stop", coalesce(first_failure, lit(PAGE_LIMIT)))
        .filter((col("page") >= 1) & (col("page") < col("_stop")))
        .drop("_stop")
    )


def entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per non-null entry, with the page columns, the entry fields and its 1-based `slot`."""
    page_columns = [name for name in pages.columns if name != "results"]
    return (
        pages.select(*page_columns, posexplode("results").alias("_index", "_entry"))
        .filter(col("_entry").isNotNull())
        .select(*page_columns, (col("_index") + 1).alias("slot"), "_entry.*")
    )


def get_entries_by_position(pages: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each of the distinct `positions` (fetch_id, slot, ...) to all fields of the entry at that position.

    Jobs select entries by id first and then look up the full entries here, so the long text fields of other entries
    are never sorted. Under `with_bloom_filters`, pages with no selected entry are also dropped before the shuffle.
    """
    # Spark only builds a runtime Bloom filter from a join side that has a filter predicate.
    joined = salted_join(
        pages.select("fetch_id", "results"),
        positions.filter(col("slot") >= 1),
        ["fetch_id"],
    )
    selected = joined.select(
        *positions.columns, element_at("results", col("slot")).alias("entry")
    )
    return selected.dropDuplicates(["fetch_id", "slot"]).select(
        *positions.columns, "entry.*"
    )


def listings(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the entries with a non-null id from all successful pages, pruned to the id and `fields`."""
    pruned = select_entry_fields(
        pages.filter(~page_failed()), ["id", *(name for name in fields if name != "id")]
    )
    return entries(pruned).filter(col("id").isNotNull())


def get_latest_listings(listings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the entry from the latest request for each key, breaking ties by the lowest slot."""
    return last_per_key(listings_df, keys, ["fetch_id", -col("slot")])
