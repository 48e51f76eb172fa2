"""Size estimates that let operators choose a simpler plan for small inputs."""

import math

from pyspark.sql import DataFrame, SparkSession

from reelmill.settings import ROWS_PER_KEY, SMALL_INPUT_BYTES

# Spark's minimum file split size, and the input size at which parsing justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_COSTLY_TASK_BYTES = 256 * 1024

# Approximate Parquet size of a row with a few integer columns.
_NARROW_ROW_BYTES = 5


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files without running a job. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_max_rows(df: DataFrame) -> int:
    """Estimate the maximum row count of the input files, assuming narrow rows. Does not run a job."""
    return input_bytes(df) // _NARROW_ROW_BYTES


def is_small(df: DataFrame) -> bool:
    """Return whether a single task could process `df` without becoming a straggler."""
    return input_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def is_tiny(df: DataFrame) -> bool:
    """Return whether the input files are too small to contain a hot key, even if the rows compress well."""
    return input_bytes(df) <= _NARROW_ROW_BYTES * ROWS_PER_KEY.of(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the full size of the input files is within the session's broadcast threshold."""
    return input_bytes(df) <= _broadcast_limit(df.sparkSession)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` allows a broadcast join. Does not run a job."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _broadcast_limit(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for row-expanding stages, which AQE would otherwise coalesce by input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Scale the task count to `row_count`, up to `get_shuffle_partitions`. Startup overhead dominates tiny tasks."""
    return max(
        1,
        min(
            math.ceil(3 * row_count / ROWS_PER_KEY.of(spark)),
            get_shuffle_partitions(spark),
        ),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch input that has too few splits to use all cores. Call before expensive per-row work."""
    if df.isStreaming:
        return df
    size_bytes = input_bytes(df)
    num_partitions = min(
        size_bytes // _COSTLY_TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES) > 0
        else df
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
