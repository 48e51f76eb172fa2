"""Republish the full document store to the warehouse, validating row counts at every stage."""

from reelmill.parallel import run_concurrently
from reelmill.plans.date_typing import find_invalid_date_texts, type_leftover_dates
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.export import LOADED, write_export
from reelmill.sources.generations import replace_parquet


class RowCountError(RuntimeError):
    """Raised when a stage drops or duplicates rows."""


def republish(catalogue: Catalogue) -> int:
    """Parse any remaining date strings, export the store, and load it into the lake and then the warehouse.

    Unparseable dates are written to the catalogue's `bad_dates` directory. A row count mismatch fails the
    job before the next stage. Returns the number of movies published.
    """
    catalogue.require_store()
    type_leftover_dates(catalogue.store)
    documents = catalogue.store.read()
    stored_count, exported_count, _ = run_concurrently(
        catalogue.spark,
        documents.count,
        lambda: write_export(documents, catalogue.export_path),
        lambda: replace_parquet(
            find_invalid_date_texts(documents), f"{catalogue.root}/bad_dates"
        ),
    )
    require_count("export", exported_count, stored_count)
    require_count(
        "lake",
        catalogue.lake.load_own_export(catalogue.export_path)[LOADED],
        stored_count,
    )
    require_count(
        "warehouse", catalogue.warehouse.publish(catalogue.lake.movies()), stored_count
    )
    return stored_count


def require_count(stage: str, count: int, expected: int) -> None:
    if count != expected:
        raise RowCountError(
            f"the {stage} has {count} movies, but the store has {expected}"
        )
