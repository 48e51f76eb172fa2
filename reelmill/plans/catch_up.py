"""Backfill multiple landed run dates and record each date's read and insert counts in a ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
)

from reelmill.operators.listings import used_pages, select_entry_ids
from reelmill.plans.harvest import Landed, harvest
from reelmill.schemas import DATE, LONG, build_struct
from reelmill.sources import files
from reelmill.sources.document_store import DocumentStore, creation_day
from reelmill.sources.versioned import VersionedTable

_READ_COUNTS = ("runs", "pages_used", "entries", "distinct_ids")
LEDGER_SCHEMA = build_struct(
    run_date=DATE, **dict.fromkeys((*_READ_COUNTS, "inserted", "store_rows"), LONG)
)


def catch_up(store: DocumentStore, ledger: VersionedTable, landed: Landed) -> None:
    """Harvest all `landed` run dates in one pass and update the ledger.

    Insert counts are derived from the documents added to the store since the ledger was created. This makes
    reruns idempotent, even after a failure between the harvest and the ledger update.
    """
    baseline = files.load_or_compute_json(
        ledger.spark, f"{ledger.path}/_opening_balance", lambda: _get_store_stats(store)
    )
    harvest(store, landed)

    pages = landed.page_ids
    batch_dates = pages.select("run_date").distinct()
    prior_stats = (
        ledger.read()
        .select("run_date", *_READ_COUNTS)
        .join(batch_dates, "run_date", "left_anti")
    )
    insert_counts = (
        store.read()
        .filter(col("doc_id") > baseline["last_doc_id"])
        .groupBy(creation_day().alias("run_date"))
        .agg(count("*").alias("inserted"))
    )
    # One row per run date, so the unpartitioned window stays small.
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("run_date"))
    daily_stats = (
        summarize_pages_by_date(pages)
        .union(prior_stats)
        .join(insert_counts, "run_date", "left")
        .fillna(0)
    )
    ledger.replace(
        daily_stats.withColumn("store_rows", cumulative_inserts + baseline["rows"])
    )


def summarize_pages_by_date(pages: DataFrame) -> DataFrame:
    """Count the runs, the used pages, and those pages' entries and distinct ids for each run date."""
    run_counts = pages.groupBy("run_date").agg(count_distinct("feed_id").alias("runs"))
    # An empty page still produces one row, with a null index.
    exploded = used_pages(select_entry_ids(pages)).select(
        "run_date", posexplode_outer("results").alias("index", "entry")
    )
    page_stats = exploded.groupBy("run_date").agg(
        count_if(coalesce("index", lit(0)) == 0).alias("pages_used"),
        count("entry").alias("entries"),
        count_distinct("entry").alias("distinct_ids"),
    )
    return run_counts.join(page_stats, "run_date", "left").fillna(0)


def _get_store_stats(store: VersionedTable) -> dict:
    max_doc_id = coalesce(F.max("doc_id"), lit(0)).alias("last_doc_id")
    return store.read().agg(max_doc_id, count("*").alias("rows")).first().asDict()
