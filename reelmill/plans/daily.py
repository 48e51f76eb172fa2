"""The daily job: landed pages -> document store -> JSON export -> lake -> warehouse -> actor CSV."""

import datetime
import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelmill.parallel import run_concurrently
from reelmill.plans.actor_export import export_actor_csv
from reelmill.plans.date_typing import type_dates_of_runs
from reelmill.plans.harvest import Landed, harvest
from reelmill.plans.republish import require_count
from reelmill.sources import files
from reelmill.sources.catalogue import Catalogue
from reelmill.sources.export import LOADED, write_export
from reelmill.sources.generations import latest_generation_path
from reelmill.sources.readiness import require_dataset
from reelmill.sources.tables import locate_table, read_table

log = logging.getLogger(__name__)

_LANDED_TABLES = ("feed_pages", "credit_responses")


class DailyJob(Catalogue):
    """Pipeline that reads feed_pages and credit_responses from `landing` and writes all outputs under `root`.

    Each stage is an idempotent method that validates its input and can be scheduled as a separate task. `run`
    calls the stages in order and writes a completion marker tied to each stage's input. A restart therefore
    resumes at the first incomplete stage, and a run without new input is a no-op.
    """

    def __init__(
        self, spark: SparkSession, landing: str, root: str, database: str = "warehouse"
    ):
        super().__init__(spark, root, database)
        self.landing = landing

    def run(
        self, run_dates: Sequence[datetime.date] | None = None, actor_csv: bool = True
    ) -> dict[str, dict]:
        """Process `run_dates` (default: all landed dates) and return the reports of the stages that ran."""
        landing_fingerprint = self._landed_files()
        run_dates = sorted(set(self.landed_dates() if run_dates is None else run_dates))
        reports: dict[str, dict] = {}

        def run_stage(
            stage: str,
            inputs: object,
            action: Callable[[], dict],
            get_version: Callable[[], object] = tuple,
        ) -> object:
            """Run `action` unless the current output was already built from `inputs`. Return the output version."""
            if files.exists(
                self.spark, self._record(stage, inputs, output_version := get_version())
            ):
                log.info("%s: already finished", stage)
                return output_version
            reports[stage] = action()
            log.info("%s: %s", stage, reports[stage])
            files.create_json(
                self.spark,
                self._record(stage, inputs, output_version := get_version()),
                reports[stage],
            )
            return output_version

        run_stage(
            "harvest", (run_dates, landing_fingerprint), lambda: self.harvest(run_dates)
        )
        run_stage(
            "type_dates",
            (run_dates, landing_fingerprint),
            lambda: self.type_dates(run_dates),
        )
        self.warehouse.restore()
        export_version = run_stage(
            "export",
            self.store.version,
            self.export,
            lambda: self._edition_of(self.export_path),
        )
        store_count = reports.get("export", {}).get("rows")
        lake_version = run_stage(
            "lake",
            export_version,
            lambda: self.fill_lake(store_count),
            lambda: self._edition_of(self.lake.path),
        )
        table_version = run_stage(
            "warehouse", lake_version, self.publish, self.warehouse.edition
        )
        if actor_csv:
            run_stage(
                "actor_csv",
                table_version,
                self.export_actors,
                lambda: self._edition_of(self.csv_path),
            )
        return reports

    def landed_dates(self) -> list[datetime.date]:
        dates = (
            read_table(self.spark, self.landing, "feed_pages")
            .select("run_date")
            .distinct()
        )
        return [row.run_date for row in dates.collect()]

    def harvest(self, run_dates: Sequence[datetime.date]) -> dict:
        """Append new movies from the pages for `run_dates` to the store, with their credits."""
        return harvest(self.store, Landed.read(self.spark, self.landing, run_dates))

    def type_dates(self, run_dates: Sequence[datetime.date]) -> dict:
        """Parse date strings into timestamps in the documents for `run_dates`."""
        self.require_store()
        return type_dates_of_runs(self.store, run_dates)

    def export(self) -> dict:
        """Overwrite the JSON Lines export with a full snapshot of the store."""
        self.require_store()
        return {"rows": write_export(self.store.read(), self.export_path)}

    def fill_lake(self, store_count: int | None = None) -> dict:
        """Reload the lake from the export, and fail if its row count differs from the store's.

        Pass `store_count` from an export that has just run to avoid recounting the store.
        """
        report, expected_count = run_concurrently(
            self.spark,
            lambda: self.lake.load_own_export(self.export_path),
            lambda: self.store.read().count() if store_count is None else store_count,
        )
        require_count("lake", report[LOADED], expected_count)
        return report

    def publish(self) -> dict:
        """Publish the lake to the warehouse table, creating the database and table if needed."""
        return {"rows": self.warehouse.publish(self.lake.movies())}

    def export_actors(self, single_file: bool = False) -> dict:
        """Overwrite the actor CSV from the warehouse table."""
        return {"rows": export_actor_csv(self.warehouse, self.csv_path, single_file)}

    def _landed_files(self) -> str:
        paths = [
            locate_table(self.spark, self.landing, table)[0] for table in _LANDED_TABLES
        ]
        for table, path in zip(_LANDED_TABLES, paths):
            require_dataset(self.spark, path, f"the landed {table}")
        return files.fingerprint(self.spark, *paths)

    def _edition_of(self, output_path: str) -> tuple | None:
        """Return a version id for the latest generation, if any. It is unique even if generation numbers are reused."""
        marker = f"{latest_generation_path(self.spark, output_path)}/_SUCCESS"
        if files.exists(self.spark, marker):
            return marker.removeprefix(output_path), files.modified_at(
                self.spark, marker
            )
        return None

    def _record(self, stage: str, inputs: object, output_version: object) -> str:
        return f"{self.root}/_finished/{stage}-{hashlib.sha256(repr((inputs, output_version)).encode()).hexdigest()[:16]}"
