"""Crash recovery test for the daily job, intended to run against a new deployment's storage and catalog."""

import contextlib

from pyspark.sql import SparkSession

from reelmill.plans.daily import DailyJob
from reelmill.sources.document_store import DocumentStore


class _SimulatedCrash(Exception):
    """Raised to abort the job without cleanup, simulating a killed process."""


class _CrashBeforeCommitStore(DocumentStore):
    def commit(
        self, folders: list[str], batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        raise _SimulatedCrash


class _CrashBeforeLoadJob(DailyJob):
    def publish(self) -> dict:
        raise _SimulatedCrash


def run_with_simulated_crashes(
    spark: SparkSession, landing_dir: str, root: str, database: str
) -> DailyJob:
    """Run the daily job through the warehouse load with two simulated crashes, and return the completed job.

    The first crash leaves uncommitted document files in the store. The second occurs between the export and
    the warehouse load. Each restart creates a new job that relies only on the state persisted under `root`.
    """
    first_attempt = DailyJob(spark, landing_dir, root, database)
    first_attempt.store = _CrashBeforeCommitStore(spark, first_attempt.store.path)
    with contextlib.suppress(_SimulatedCrash):
        first_attempt.run(actor_csv=False)

    with contextlib.suppress(_SimulatedCrash):
        _CrashBeforeLoadJob(spark, landing_dir, root, database).run(actor_csv=False)

    final_attempt = DailyJob(spark, landing_dir, root, database)
    final_attempt.run(actor_csv=False)
    return final_attempt
