"""Parse the date strings of harvested documents into timestamps."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull, when

from reelmill.functions.dates import DATE_PATTERN, parse_day
from reelmill.operators.columns import update_where
from reelmill.schemas import DATE_COLUMNS
from reelmill.sources.document_store import DocumentStore


class BadDateError(ValueError):
    """Raised in strict mode when a string is not a valid yyyy-MM-dd date."""


def needs_date_typing(run_dates: Sequence[datetime.date]) -> Column:
    """Match unparsed documents from `run_dates`. Parsing clears `created_at_text`, so they never match again."""
    return col("created_at_text").isin([run_date.isoformat() for run_date in run_dates])


def is_invalid_date_text(date_text: Column) -> Column:
    return date_text.isNotNull() & parse_day(date_text).isNull()


def type_dates_of_runs(
    store: DocumentStore, run_dates: Sequence[datetime.date], strict: bool = False
) -> dict:
    """Parse dates in the documents for `run_dates`, rewriting only the affected daily slices of the store.

    An invalid release date string is preserved and its timestamp is null. With `strict`, it fails the job before
    any write. Returns the number of pending documents and how many of them had an invalid release date.
    """
    is_pending = needs_date_typing(run_dates)
    metrics = {
        "due": count("*"),
        "bad_release": count_if(is_invalid_date_text(col("release_date_text"))),
    }
    daily_stats = store.measure_slices(
        store.read_with_origin().filter(is_pending),
        starting=bool_or("in_starting_data"),
        **metrics,
    )
    report = {
        metric: sum(stats[metric] for stats in daily_stats.values())
        for metric in metrics
    }
    if strict and report["bad_release"]:
        raise BadDateError(
            "{bad_release} of {due} due documents have a bad release date".format(
                **report
            )
        )
    if daily_stats:
        updates = _parse_date_column("created_at") | _parse_date_column("release_date")
        documents = store.read_slices(
            daily_stats,
            in_starting_data=any(stats["starting"] for stats in daily_stats.values()),
        )
        store.replace_slices(daily_stats, update_where(documents, is_pending, updates))
    return report


def type_leftover_dates(store: DocumentStore) -> None:
    """Parse all valid date strings left by interrupted runs, regardless of run date."""
    created_pending, release_pending = (
        isnull(name) & parse_day(col(f"{name}_text")).isNotNull()
        for name in DATE_COLUMNS
    )

    def parse_pending_dates(documents: DataFrame) -> DataFrame:
        documents = update_where(
            documents, created_pending, _parse_date_column("created_at")
        )
        return update_where(
            documents, release_pending, _parse_date_column("release_date")
        )

    store.update(
        lambda documents: documents.filter(created_pending | release_pending),
        parse_pending_dates,
    )


def find_invalid_date_texts(documents: DataFrame) -> DataFrame:
    """Return one row per unparseable date string, with the reason: empty, no_such_day or bad_format."""
    date_text = col("date_text")
    reason = (
        when(date_text == "", "empty")
        .when(date_text.rlike(DATE_PATTERN), "no_such_day")
        .otherwise("bad_format")
    )
    return (
        documents.filter(isnotnull("created_at_text") | isnotnull("release_date_text"))
        .select("doc_id", *(col(f"{name}_text").alias(name) for name in DATE_COLUMNS))
        .unpivot("doc_id", DATE_COLUMNS, "field", "date_text")
        .filter(is_invalid_date_text(date_text))
        .withColumn("reason", reason)
    )


def _parse_date_column(col_name: str) -> dict[str, Column]:
    date_text = col(f"{col_name}_text")
    return {
        col_name: parse_day(date_text),
        f"{col_name}_text": when(is_invalid_date_text(date_text), date_text),
    }
