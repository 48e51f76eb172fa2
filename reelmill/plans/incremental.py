"""Incremental daily job that loads only each run date's movies, for catalogues too large to export in full daily."""

import datetime
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from reelmill.operators.credits import cast_names
from reelmill.operators.joins import salted_join, find_new_keys
from reelmill.parallel import run_concurrently
from reelmill.plans.daily import DailyJob
from reelmill.plans.graph_load import load_rows
from reelmill.sources.scratch import MaterializedStep
from reelmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_increment(
    job: DailyJob, run_dates: Sequence[datetime.date] | None = None
) -> dict:
    """Harvest `run_dates`, append their movies to the existing warehouse, and merge their casts into the graph.

    Each step is idempotent and inserts only rows missing from its target, so an interrupted run can be retried
    and incremental runs can be interleaved with full runs.
    """
    run_dates = job.landed_dates() if run_dates is None else run_dates
    if not run_dates:
        return {}
    report = {
        "harvest": job.harvest(run_dates),
        "type_dates": job.type_dates(run_dates),
    }
    documents = job.store.read_slices([run_date.isoformat() for run_date in run_dates])
    job.warehouse.restore()
    report["warehouse"], report["graph"] = run_concurrently(
        job.spark,
        lambda: {"rows": append_missing(job.warehouse, documents)},
        lambda: load_rows(job.graph, cast_names(documents, "id", "title")),
    )
    log.info("increment: %s", report)
    return report


def append_missing(warehouse: Warehouse, movies: DataFrame) -> int:
    """Append the `movies` with new ids (null-safe comparison) as a single batch and return the row count."""
    join_key = struct("id").alias("_key")
    new_keys = MaterializedStep(
        find_new_keys(movies.select("id"), warehouse.read()).select(join_key)
    )
    appended_count = 0
    if new_keys.count:
        batch = salted_join(
            movies.select("*", join_key), new_keys.rows, ["_key"], "left_semi"
        )
        appended_count = warehouse.append(batch, f"increment-{uuid.uuid4().hex}")
    new_keys.discard()
    return appended_count
