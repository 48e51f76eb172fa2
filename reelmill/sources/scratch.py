"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`.

Lineage is cut by writing Parquet there. The rows then outlive any executor, and the optimizer learns their
real size, which an RDD checkpoint would hide behind the estimate of the plan that made them.
"""

import functools
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from reelmill.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps each checkpoint folder this process has used to its own subfolder there.
_run_folders: dict[str, OwnedFolder] = {}


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="reelmill-")


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    root = checkpoint_folder(spark)
    return OwnedFolder(
        spark,
        _run_folders.setdefault(root, OwnedFolder(spark, root, "reelmill")).path,
        prefix,
    )


def discard_scratch() -> None:
    """Remove all intermediate results of this process. DataFrames that read them become unusable."""
    while _run_folders:
        _run_folders.popitem()[1].discard()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint folder."""
    return scratch_folder(spark, prefix).path


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (as "rows") and `metrics` during the next write."""
    observation = Observation()
    columns = [column.alias(name) for name, column in metrics.items()]
    return rows.observe(observation, expr("count(*) AS rows"), *columns), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate their lineage."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "step"))


class MaterializedStep:
    """A materialized DataFrame with its row count and `metrics`, used to drive iterative algorithms."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._folder = scratch_folder(rows.sparkSession, "step")
        observed_df, observation = observe_metrics(rows, **metrics)
        self.rows = _write_and_read(observed_df, self._folder.path)
        self.measures = observation.get
        self.count = self.measures["rows"]

    @property
    def path(self) -> str:
        return self._folder.path

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the materialized rows in another session."""
        return spark.read.schema(self.rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete this step's files. Call only after all downstream results are materialized."""
        self._folder.discard()


def read_steps(spark: SparkSession, steps: list[MaterializedStep]) -> DataFrame:
    """Read any number of steps with the same schema in a single scan."""
    return spark.read.schema(steps[0].rows.schema).parquet(
        *(step.path for step in steps)
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
