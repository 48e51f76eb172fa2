"""CSV with headers that round-trips quotes, backslashes, line breaks, surrounding whitespace and empty strings.

Quotes are escaped by doubling, as in RFC 4180. Null is an empty field, and an empty string is a pair of quotes.
"""

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.schemas import TEXT, build_struct
from reelmill.sources.generations import latest_generation_path, next_generation
from reelmill.sources.readiness import require_dataset
from reelmill.sources.scratch import observe_metrics

# Multiline CSV is not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> int:
    """Replace the output at `path` and return the row count.

    Use `single_file` for importers that require one file. It sends all rows through a single task, so it is only
    suitable for small exports.
    """
    observed_df, observation = observe_metrics(
        rows.repartition(1) if single_file else rows
    )
    writer = observed_df.write.options(
        **_DIALECT, maxRecordsPerFile=0 if single_file else ROWS_PER_FILE
    )
    with next_generation(rows.sparkSession, path) as folder:
        writer.csv(folder.path, lineSep="\n")
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read `columns` by name, as strings. Each path is a file, or a folder of files with the same header."""
    reader, paths = spark.read.options(**_reader_options()), [
        latest_generation_path(spark, path) for path in paths
    ]
    for path in paths:
        require_dataset(spark, path, "the CSV delivery")
    return functools.reduce(
        DataFrame.union, (reader.csv(path).select(*columns) for path in paths)
    )


def stream_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the .csv files under `folder`. Their headers must match `columns`, in order."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(
        **_reader_options(),
        **rate_limit,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    return reader.csv(folder, build_struct(**dict.fromkeys(columns, TEXT)))


def _reader_options() -> dict:
    # Spark reads any field equal to nullValue as null, which by default includes empty strings. With a sentinel
    # that appears in no file, only unquoted empty fields become null.
    return _DIALECT | {
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
