"""Audits of harvest completeness and of the store's readiness for export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    size,
    when,
)

from reelmill.functions.nested import has_items
from reelmill.operators.credits import is_error
from reelmill.operators.listings import (
    PAGE_KEYS,
    PAGE_LIMIT,
    RUN_KEYS,
    listings,
    page_failed,
)
from reelmill.sources.document_store import creation_day


def page_cutoffs(pages: DataFrame) -> DataFrame:
    """Report where and why each run's pagination stopped, its retries, and its used, missing and ignored pages."""
    page = col("page")
    stop_page = col("stop_page")
    requests = pages.select(
        *PAGE_KEYS, "fetch_id", page_failed().alias("failed")
    ).distinct()
    latest_attempts = requests.groupBy(*PAGE_KEYS).agg(
        max_by("failed", "fetch_id").alias("failed"), (count("*") - 1).alias("retries")
    )
    # Collect page numbers only up to the limit. Pages beyond it are always ignored, so a count is enough.
    runs = latest_attempts.groupBy(*RUN_KEYS).agg(
        least(F.min(when(col("failed"), page)), lit(PAGE_LIMIT)).alias("stop_page"),
        collect_list(when(page <= PAGE_LIMIT, page)).alias("pages"),
        count_if(page > PAGE_LIMIT).alias("beyond_limit"),
        F.max(page).alias("last_page"),
        F.sum("retries").alias("retries"),
    )
    used_pages = F.filter(
        "pages", lambda page_number: (page_number >= 1) & (page_number < stop_page)
    )
    pages_after_stop = F.filter("pages", lambda page_number: page_number > stop_page)
    stop_reason = when(stop_page < PAGE_LIMIT, "failure").when(
        col("last_page") >= PAGE_LIMIT, "limit"
    )
    return runs.select(
        *RUN_KEYS,
        "stop_page",
        stop_reason.otherwise("unfinished").alias("stop_reason"),
        size(used_pages).cast("long").alias("pages_used"),
        (coalesce(array_max(used_pages), lit(0)) - size(used_pages))
        .cast("long")
        .alias("pages_missing"),
        (size(pages_after_stop) + col("beyond_limit")).alias("pages_ignored"),
        "retries",
    )


def credits_coverage(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Report response and error counts per listed movie, and the completeness of its latest successful response."""
    has_cast = has_items("cast_list.person_id")
    has_crew = has_items("crew_list.person_id")
    status = (
        when(has_cast & has_crew, "complete")
        .when(has_cast, "no_crew")
        .when(has_crew, "no_cast")
    )
    response_stats = (
        responses.withColumn(
            "status", when(~is_error(), status.otherwise("no_credits"))
        )
        .select(col("movie_id").alias("id"), "fetch_id", "status")
        .distinct()
        .groupBy("id")
        .agg(
            count("*").alias("responses"),
            count_if(isnull("status")).alias("errors"),
            max_by("status", when(isnotnull("status"), col("fetch_id"))).alias(
                "status"
            ),
        )
        .fillna({"status": "only_errors"})
    )
    listed_ids = listings(pages).select("id").distinct()
    return listed_ids.join(response_stats, "id", "left").fillna(
        {"responses": 0, "errors": 0, "status": "never_fetched"}
    )


def store_readiness(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Report each day's typed and untyped document counts and its state: empty, pending or done (ready for export)."""
    document_dates = documents.select(
        creation_day().alias("run_date"), isnotnull("created_at").alias("is_typed")
    )
    days = document_dates.dropna().union(
        pages.select("run_date", lit(None).cast("boolean"))
    )
    state = (
        when(col("untyped") > 0, "pending")
        .when(col("typed") > 0, "done")
        .otherwise("empty")
    )
    return (
        days.groupBy("run_date")
        .agg(
            count_if("is_typed").alias("typed"),
            count_if(~col("is_typed")).alias("untyped"),
        )
        .withColumn("state", state)
    )
