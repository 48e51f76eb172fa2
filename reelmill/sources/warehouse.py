"""The warehouse movie table, which analysts query by name through the Spark catalog."""

import re

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.columns import conform_to_schema
from reelmill.schemas import MOVIE
from reelmill.sources import files
from reelmill.sources.readiness import MissingInputError, require_dataset
from reelmill.sources.scratch import observe_metrics

_SNAPSHOT_PREFIX = "snapshot-"


class Warehouse:
    """The external table `database.table`, stored under `location`.

    Each publish writes a new snapshot folder and then updates the table location. Readers see the previous
    snapshot until then, so a new snapshot can be computed from the table itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = "warehouse",
        table: str = "movies",
    ):
        for identifier in (database, table):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(f"not a plain SQL identifier: {identifier!r}")
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = database
        self.name = f"{database}.{table}"
        self._folder = f"{self.location}/{table}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        self._require_table()
        return self.spark.table(self.name)

    def create_if_missing(self, path: str) -> None:
        """Create the database and the external table over the Parquet data at `path` if they do not exist."""
        require_dataset(self.spark, path, "the warehouse's data")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.location)}"
        )
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name} ({MOVIE.toDDL()})
            USING PARQUET OPTIONS (compression 'snappy', recursiveFileLookup 'true')
            LOCATION {_quote_sql_string(files.qualify_path(self.spark, path))}""")

    def restore(self) -> None:
        """Register the latest complete snapshot if the table is missing from the catalog, e.g. in a new catalog."""
        if self.exists():
            return
        for name in reversed(self._snapshots()):
            if files.exists(self.spark, f"{self._folder}/{name}/_SUCCESS"):
                self.create_if_missing(f"{self._folder}/{name}")
                return

    def publish(self, movies: DataFrame) -> int:
        """Overwrite the table with `movies`, creating it on the first run. Return the row count."""
        snapshot_ids = [
            int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in self._snapshots()
        ]
        path = (
            f"{self._folder}/{_SNAPSHOT_PREFIX}{max(snapshot_ids, default=0) + 1:06d}"
        )
        row_count = _write_movies(movies, path)
        if self.exists():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(path)}"
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            self.create_if_missing(path)
        return row_count

    def append(self, movies: DataFrame, batch_name: str) -> int:
        """Append `movies` unless `batch_name` has already been loaded. Return the number of rows added.

        The batch is staged in a hidden folder and committed with a single rename, so the load is atomic.
        A marker file outside the snapshot keeps the load idempotent after later snapshots are published.
        """
        if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
            raise ValueError(
                f"a batch name may hold only letters, digits and _ . -, not {batch_name!r}"
            )
        snapshot = self._current_snapshot()
        name = f"batch-{batch_name}"
        marker_path = f"{self._folder}/_loaded/{name}"
        if files.exists(self.spark, marker_path):
            return 0
        row_count = 0
        if not files.exists(self.spark, f"{snapshot}/{name}"):
            staging_folder = files.OwnedFolder(self.spark, snapshot, "_incoming")
            row_count = _write_movies(movies, staging_folder.path)
            staging_folder.publish_as(name)
        self.spark.catalog.refreshTable(self.name)
        files.create_json(self.spark, marker_path, {"snapshot": snapshot})
        return row_count

    def edition(self) -> list[str]:
        """Return the current snapshot's name and listing, a fingerprint that changes on every publish or append."""
        if not self.exists():
            return []
        snapshot = self._current_snapshot()
        return [snapshot.rpartition("/")[2], *files.list_names(self.spark, snapshot)]

    def unused_folders(self) -> list[str]:
        """List the paths of snapshots older than the current one."""
        current = next(iter(self.edition()), "")
        return [
            f"{self._folder}/{name}" for name in self._snapshots() if name < current
        ]

    def _require_table(self) -> None:
        if not self.exists():
            raise MissingInputError(f"the warehouse table {self.name} does not exist")

    def _snapshots(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._folder)
            if name.startswith(_SNAPSHOT_PREFIX)
        ]

    def _current_snapshot(self) -> str:
        self._require_table()
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(row.data_type for row in details if row.col_name == "Location")


def _write_movies(movies: DataFrame, path: str) -> int:
    observed_df, observation = observe_metrics(conform_to_schema(movies, MOVIE))
    observed_df.write.parquet(path, compression="snappy")
    return observation.get["rows"]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
