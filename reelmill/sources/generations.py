"""Full-refresh outputs, such as the export, the lake and the actor CSV.

Each write creates a new numbered folder (a generation) under the output path, and readers use the latest. The folder
is renamed into place only once complete, so a failed write leaves the previous output intact.
"""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources import files

_PREFIX = "generation-"


def list_generations(spark: SparkSession, path: str) -> list[str]:
    """List the published generations under `path`, oldest first."""
    return [
        f"{path}/{name}"
        for name in files.list_names(spark, path)
        if name.startswith(_PREFIX)
    ]


def latest_generation_path(spark: SparkSession, path: str) -> str:
    """Return the latest generation's path, or `path` itself if it has none, as with externally written data."""
    return [path, *list_generations(spark, path)][-1]


@contextlib.contextmanager
def next_generation(spark: SparkSession, path: str) -> Iterator[files.OwnedFolder]:
    """Yield a staging folder and publish it as the latest generation if the block succeeds."""
    staging_folder = files.OwnedFolder(spark, path, "_draft")
    try:
        yield staging_folder
    except BaseException:
        staging_folder.discard()
        raise
    generation_numbers = [
        int(folder.rpartition(_PREFIX)[2]) for folder in list_generations(spark, path)
    ]
    staging_folder.publish_as(f"{_PREFIX}{max(generation_numbers, default=0) + 1:06d}")


def replace_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `df` as Snappy-compressed Parquet to a new generation at `path`."""
    with next_generation(df.sparkSession, path) as folder:
        df.write.parquet(folder.path, partitionBy=partition_by, compression="snappy")
