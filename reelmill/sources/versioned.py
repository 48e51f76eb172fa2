"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is then committed by adding a small version file that lists the table's
folders. A job that fails before the commit leaves an orphaned folder, and readers keep seeing the previous
version. Data files are immutable, so a job can safely read the table that it is overwriting.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, split
from pyspark.sql.types import StructType

from reelmill.operators.columns import conform_to_schema, empty_dataframe
from reelmill.sources import files
from reelmill.sources.readiness import require_dataset
from reelmill.sources.scratch import observe_metrics

Transform = Callable[[DataFrame], DataFrame]


def is_starting_data(folder: str) -> bool:
    """Return whether a folder entry is the URI of the source data that the table was cloned from."""
    return not folder.startswith("rows-")


class VersionedTable:
    """A handle on the table at `path` that sees the version it was opened at, plus its own writes.

    Only one writer at a time is supported: a write through a stale handle fails. A table that has never
    been written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._options = {"compression": "snappy"} | (options or {})
        versions = [
            int(name)
            for name in files.list_names(spark, f"{path}/_versions")
            if name.isdigit()
        ]
        self.version = max(versions, default=0)
        self._state = self._load(self.version)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def folders(self) -> list[str]:
        """The current version's folders, oldest first: names under `path`, or the URI of the clone source."""
        return self._state["folders"]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch of the table's input stream has already been committed."""
        return batch_id is not None and batch_id <= self._state["batch_id"]

    def start_from(self, source_path: str) -> "VersionedTable":
        """Initialize the table as a shallow clone of the Parquet data at `source_path`, unless it exists.

        The clone is copy-on-write: source files are read in place until a write replaces their rows,
        and are never modified.
        """
        if not self.exists:
            require_dataset(self.spark, source_path, "the table to copy")
            self.commit([files.qualify_path(self.spark, source_path)])
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the current version."""
        return self._rows(self._state if version is None else self._load(version))

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after `version`, including those rewritten by an update or compaction."""
        previous_folders = self._load(version)["folders"]
        return self.read_folders(
            [folder for folder in self.folders if folder not in previous_folders]
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.location_of, folders)
        )

    def location_of(self, folder: str) -> str:
        return folder if is_starting_data(folder) else f"{self.path}/{folder}"

    def append(
        self, rows: DataFrame, batch_id: int | None = None, **metrics: Column
    ) -> dict:
        """Append `rows`. Like the replace methods, return the row count (as "rows") and the values of `metrics`."""
        return self.replace_folders([], rows, batch_id, **metrics)

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **metrics: Column
    ) -> dict:
        return self.replace_folders(self.folders, rows, batch_id, **metrics)

    def update(self, row_filter: Transform, transform: Transform) -> None:
        """Apply `transform` to the folders in which `row_filter` matches a row, rewriting only those folders."""
        if not self.folders:
            return
        parent_folder = element_at(split("_metadata.file_path", "/"), -2)
        matched_df = (
            row_filter(self.read().withColumn("_folder", parent_folder))
            .select("_folder")
            .distinct()
        )
        # Collects only one row per folder. Any name not in the table's folder list belongs to the clone source.
        names = {row["_folder"] for row in matched_df.collect()}
        source_matched = bool(names - set(self.folders))
        affected = [
            name
            for name in self.folders
            if name in names or (is_starting_data(name) and source_matched)
        ]
        if affected:
            self.replace_folders(affected, transform(self.read_folders(affected)))

    def replace_folders(
        self,
        old_folders: Collection[str],
        rows: DataFrame,
        batch_id: int | None = None,
        metadata: dict | None = None,
        **metrics: Column,
    ) -> dict:
        """Replace `old_folders` with `rows`. A micro-batch that has already been committed is skipped."""
        if self.has_batch(batch_id):
            return {"rows": 0, **dict.fromkeys(metrics)}
        folder = files.OwnedFolder(self.spark, self.path, "rows")
        observed_df, observation = observe_metrics(rows, **metrics)
        new_folders = self._write(conform_to_schema(observed_df, self.schema), folder)
        metric_values = observation.get
        folders = [name for name in self.folders if name not in old_folders]
        if metric_values["rows"]:
            folders += new_folders
        else:
            folder.discard()
        if (
            folders != self.folders
            or metadata
            or batch_id is not None
            or not self.exists
        ):
            self.commit(folders, batch_id, metadata)
        return metric_values

    def fold(self, max_folders: int = 32, merge: Transform | None = None) -> None:
        """Compact the newer, smaller folders into one when there are more than `max_folders`, applying `merge`.

        Compaction starts at the first folder no larger than all later ones combined (or else covers the last two),
        so large old folders are rarely rewritten.
        """
        if len(self.folders) <= max_folders:
            return
        sizes = [
            files.total_bytes(self.spark, self.location_of(folder))
            for folder in self.folders
        ]
        start_candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        folders_to_compact = self.folders[next(start_candidates, -2) :]
        df = self.read_folders(folders_to_compact)
        self.replace_folders(
            folders_to_compact, merge(df) if merge else df.hint("rebalance")
        )

    def commit(
        self,
        folders: list[str],
        batch_id: int | None = None,
        metadata: dict | None = None,
    ) -> None:
        """Commit a new version consisting of `folders`. `metadata` is stored with it and carried forward."""
        last_batch_id = self._state["batch_id"] if batch_id is None else batch_id
        state = (
            self._state
            | (metadata or {})
            | {"folders": folders, "batch_id": last_batch_id}
        )
        files.create_json(self.spark, self._version_file(self.version + 1), state)
        self.version, self._state = self.version + 1, state

    def unused_folders(self) -> list[str]:
        """List the paths left by old versions or interrupted writes, for cleanup under a retention policy."""
        data_folders = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("rows-")
        ]
        unused, current = [], set(self.folders)
        for name in (name for name in data_folders if name not in current):
            partitions = [
                f"{name}/{p}"
                for p in files.list_names(self.spark, self.location_of(name))
                if "=" in p
            ]
            unused += (
                [name]
                if current.isdisjoint(partitions)
                else [p for p in partitions if p not in current]
            )
        return list(map(self.location_of, unused))

    def _rows(self, state: dict) -> DataFrame:
        return self.read_folders(state["folders"])

    def _write(self, rows: DataFrame, folder: files.OwnedFolder) -> list[str]:
        """Write `rows` and return the folder entries to record in the version file."""
        rows.write.options(**self._options).parquet(folder.path)
        return [folder.name]

    def _load(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "batch_id": -1}
        return files.read_json(self.spark, self._version_file(version))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}"
