"""Versioned tables partitioned by day or hour, so that operations touch only the partitions they need."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import StructType

from reelmill.sources import files
from reelmill.sources.readiness import has_matching_rows
from reelmill.sources.versioned import Transform, VersionedTable, is_starting_data


class PartitionedTable(VersionedTable):
    """A table where each folder holds one partition ("slice"): one value of `partition_by`, a date or a number.

    Seed data from `start_from` is unpartitioned and stays in place. When a partition is rewritten, the version
    records it as moved, and reads exclude that partition's rows from the seed data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: Column
    ):
        super().__init__(spark, path, schema)
        self._slice = coalesce(partition_by.cast("string"), lit("none"))

    def slices_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in `rows`. Partitions are time-based, so their number is bounded."""
        return [
            partition for (partition,) in rows.select(self._slice).distinct().collect()
        ]

    def measure_slices(self, rows: DataFrame, **metrics: Column) -> dict[str, Row]:
        """Return the aggregate `metrics` for each partition in `rows`, keyed by partition value."""
        metrics_struct = struct(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        return dict(rows.groupBy(self._slice).agg(metrics_struct).collect())

    def read_with_origin(self) -> DataFrame:
        """Read the table with an `in_starting_data` flag marking rows that still come from the seed data."""
        partitioned_df = self.read_folders(
            [folder for folder in self.folders if not is_starting_data(folder)]
        )
        return partitioned_df.selectExpr("*", "false AS in_starting_data").union(
            self._starting().selectExpr("*", "true")
        )

    def read_slices(
        self, partitions: Collection[str], in_starting_data: bool = False
    ) -> DataFrame:
        """Read `partitions`. Full rows are read from the seed data only if it still contains matching rows.

        That check requires a scan. Pass `in_starting_data` to skip it when a match is already known to exist.
        """
        df = self.read_folders(self._folders_of(partitions))
        predicate = self._slice.isin(list(partitions))
        seed_df = self._starting()
        return (
            df.union(seed_df.filter(predicate))
            if in_starting_data or has_matching_rows(seed_df, predicate)
            else df
        )

    def replace_slices(
        self, partitions: Collection[str], rows: DataFrame, batch_id: int | None = None
    ) -> dict:
        """Overwrite `partitions` with `rows`."""
        moved = (
            sorted({*self._state.get("moved", []), *partitions})
            if any(map(is_starting_data, self.folders))
            else []
        )
        return self.replace_folders(
            self._folders_of(partitions),
            self._gathered(rows),
            batch_id,
            {"moved": moved},
        )

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **metrics: Column
    ) -> dict:
        return super().replace(self._gathered(rows), batch_id, **metrics)

    def update(self, find_affected: Transform, transform: Transform) -> None:
        """Apply `transform` to the partitions where `find_affected` returns rows, leaving the others unchanged."""
        if affected_partitions := self.slices_of(find_affected(self.read())):
            self.replace_slices(
                affected_partitions, transform(self.read_slices(affected_partitions))
            )

    def fold(self, max_folders: int = 8, merge: Transform | None = None) -> None:
        """Compact each partition that appends have spread over more than `max_folders` folders."""
        counts = Counter(
            _parse_partition_value(folder)
            for folder in self.folders
            if not is_starting_data(folder)
        )
        if fragmented_partitions := [
            partition for partition, count in counts.items() if count > max_folders
        ]:
            rows = self.read_slices(fragmented_partitions)
            self.replace_slices(fragmented_partitions, merge(rows) if merge else rows)

    def _starting(self) -> DataFrame:
        return self._rows(
            self._state | {"folders": list(filter(is_starting_data, self.folders))}
        )

    def _folders_of(self, partitions: Collection[str]) -> list[str]:
        selected = set(partitions)
        return [
            folder
            for folder in self.folders
            if not is_starting_data(folder)
            and _parse_partition_value(folder) in selected
        ]

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition value to avoid small files. Spark still splits large partitions across tasks."""
        return (
            rows.withColumn("_slice", self._slice)
            .hint("rebalance", "_slice")
            .drop("_slice")
        )

    def _rows(self, state: dict) -> DataFrame:
        seed_folders = list(filter(is_starting_data, state["folders"]))
        if not seed_folders or not state.get("moved"):
            return super()._rows(state)
        partitioned_df = self.read_folders(
            [folder for folder in state["folders"] if folder not in seed_folders]
        )
        return partitioned_df.union(
            self.read_folders(seed_folders).filter(~self._slice.isin(state["moved"]))
        )

    def _write(self, rows: DataFrame, folder: files.OwnedFolder) -> list[str]:
        rows.withColumn("slice", self._slice).write.options(**self._options).parquet(
            folder.path, partitionBy="slice"
        )
        names = files.list_names(self.spark, folder.path)
        return [f"{folder.name}/{name}" for name in names if name.startswith("slice=")]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
