"""The harvest job: incrementally load new movies and their credits from the landing tables into the store."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit, struct

from reelmill.operators.columns import conform_allow_missing
from reelmill.operators.credits import attach_credits
from reelmill.operators.dedup import first_per_key
from reelmill.operators.joins import salted_join, find_new_rows
from reelmill.operators.listings import (
    HARVEST_ORDER,
    entries,
    get_entries_by_position,
    used_pages,
    select_entry_ids,
)
from reelmill.operators.ranking import number_rows
from reelmill.operators.sizing import estimate_max_rows
from reelmill.parallel import run_concurrently
from reelmill.schemas import DOCUMENT, FEED_PAGE_IDS, TRIMMED_RESPONSE
from reelmill.session import with_bloom_filters
from reelmill.sources.document_store import DocumentStore
from reelmill.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landed:
    """Harvest inputs. `page_ids` holds the same rows as `pages`, with each entry pruned to its id."""

    pages: DataFrame
    page_ids: DataFrame
    responses: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        landing: str,
        run_dates: Sequence[datetime.date] | None = None,
        credits: bool = True,
    ) -> "Landed":
        """Read the pages for `run_dates` (default: all) and, if `credits` is set, the trimmed credit responses."""
        date_filter = (
            lit(True) if run_dates is None else col("run_date").isin(list(run_dates))
        )
        return cls(
            read_table(spark, landing, "feed_pages").filter(date_filter),
            read_table(spark, landing, "feed_pages", FEED_PAGE_IDS).filter(date_filter),
            (
                read_table(spark, landing, "credit_responses", TRIMMED_RESPONSE)
                if credits
                else None
            ),
        )


def harvest(store: DocumentStore, landed: Landed, keep_repeats: bool = False) -> dict:
    """Append new movies from the landed pages to the store. Succeeds as a no-op if there are none."""
    new_entries = with_doc_ids(
        store, select_new_entries(store, landed.page_ids, keep_repeats)
    )
    return append_entries(store, landed, new_entries, repeats=keep_repeats)


def select_new_entries(
    store: DocumentStore, pages: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Return the positions of the entries to insert: the first for each id that is neither stored nor withdrawn.

    With `keep_repeats`, ids are checked only against the store as of the start of each run date, so all entries
    from an id's first date are inserted. In both modes, a multi-date batch matches processing each date in turn.
    """
    known_ids = store.known_ids()
    candidates = entries(used_pages(select_entry_ids(pages))).select(
        "id", "fetch_id", *HARVEST_ORDER
    )
    if keep_repeats:
        first_dates = find_new_rows(
            candidates.groupBy("id").agg(F.min("run_date").alias("run_date")),
            known_ids,
            ["id"],
        )
        # Wrapping the join key in a struct makes the id comparison null-safe.
        join_key = struct("id", "run_date").alias("_key")
        all_keys = pages.select("run_date", explode("results.id").alias("id")).select(
            join_key
        )
        return salted_join(
            candidates.select("*", join_key),
            first_dates.select(join_key),
            ["_key"],
            "left_semi",
            all_keys,
        ).drop("_key")
    return find_new_rows(
        first_per_key(candidates, ["id"], HARVEST_ORDER), known_ids, ["id"], narrow=True
    )


def with_doc_ids(
    store: DocumentStore,
    new_entries: DataFrame,
    order_by: Sequence[str] = HARVEST_ORDER,
) -> DataFrame:
    """Materialize `new_entries` and assign consecutive ids following the store's last `doc_id`."""
    numbered, last_id = run_concurrently(
        store.spark,
        lambda: number_rows(new_entries, order_by, "doc_id"),
        store.last_doc_id,
    )
    return numbered.withColumn("doc_id", col("doc_id") + (last_id + 1))


def append_entries(
    store: DocumentStore, landed: Landed, new_entries: DataFrame, repeats: bool = True
) -> dict:
    """Append `new_entries` to the store. Without responses, credits are left null for `backfill_credits`."""
    movies = get_entries_by_position(
        landed.pages, new_entries.select("doc_id", "fetch_id", "slot", "run_date")
    )
    if landed.responses is not None:
        movies = attach_credits(
            movies, landed.responses, ids=new_entries, repeats=repeats
        )
    without_credits = count_if(isnull("cast_list") & isnull("crew_list"))
    documents = with_bloom_filters(
        to_documents(movies), keys=estimate_max_rows(new_entries)
    )
    report = store.append(documents, without_credits=without_credits)
    log.info(
        "added %(rows)d movies, %(without_credits)d of them without credits", report
    )
    return report


def to_documents(movies: DataFrame) -> DataFrame:
    """Convert listed movies to documents with `run_date` as the creation date. Dates remain strings until parsed."""
    with_created_at = movies.withColumn(
        "created_at_text", col("run_date").cast("string")
    )
    return conform_allow_missing(
        with_created_at.withColumnRenamed("release_date", "release_date_text"), DOCUMENT
    )
