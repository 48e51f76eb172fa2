"""The Parquet lake between the JSON export and the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, transform
from pyspark.sql.types import ArrayType

from reelmill.functions.dates import parse_instant
from reelmill.schemas import CAST_MEMBER, DATE_COLUMNS, LONG, MOVIE, TEXT, build_struct
from reelmill.sources.export import LOADED, REJECTED, parse_lines, read_own_export
from reelmill.sources.generations import latest_generation_path, replace_parquet
from reelmill.sources.readiness import require_dataset
from reelmill.sources.scratch import observe_metrics

# Provenance is tracked by line number or source file, whichever the source provides.
LAKE_LINE = build_struct(
    MOVIE, line_id=LONG, source_file=TEXT, rejected_text=TEXT, status=TEXT
)

# Legacy name of known_for_department in files written with the original table schema.
OLD_DEPARTMENT_FIELD = "know_for_department"


class Lake:
    """Snappy Parquet under `path`, with movies in `status=loaded` and quarantined lines in `status=rejected`.

    A single write produces both partitions, so each line is parsed once and the two are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def load_lines(self, lines: DataFrame) -> dict:
        """Overwrite the lake with the parsed export `lines` and return the loaded and rejected counts."""
        return self._replace(parse_lines(lines))

    def load_own_export(self, export_path: str) -> dict:
        """Overwrite the lake with an export written by this library. Fails on any malformed line."""
        return self._replace(
            read_own_export(self.spark, export_path).withColumn("status", lit(LOADED))
        )

    def lines(self) -> DataFrame:
        """Return all lines, loaded or rejected, with their `status`."""
        path = latest_generation_path(self.spark, self.path)
        require_dataset(self.spark, path, "the lake")
        return self.spark.read.schema(LAKE_LINE).parquet(path)

    def movies(self) -> DataFrame:
        return self.lines().filter(col("status") == LOADED).select(*MOVIE.names)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and provenance."""
        return (
            self.lines()
            .filter(col("status") == REJECTED)
            .select("line_id", "source_file", "rejected_text")
        )

    def _replace(self, parsed_df: DataFrame) -> dict:
        counts = {
            status: count_if(col("status") == status) for status in (LOADED, REJECTED)
        }
        observed_df, observation = observe_metrics(parsed_df, **counts)
        replace_parquet(observed_df, self.path, partition_by="status")
        return observation.get


def type_snapshot_dates(snapshot: DataFrame) -> DataFrame:
    """Parse the dates of a lake snapshot that stores them as unwrapped strings. Invalid dates become null."""
    return snapshot.withColumns(
        {name: parse_instant(col(name)) for name in DATE_COLUMNS}
    )


def read_all_generations(spark: SparkSession, path: str) -> DataFrame:
    """Read movie files of any schema version under `path` into the current schema. Missing columns are null.

    An explicit superset schema covers all generations, which avoids a job to merge schemas from Parquet footers.
    """
    require_dataset(spark, path, "the lake")
    cast_member_schema = build_struct(CAST_MEMBER, **{OLD_DEPARTMENT_FIELD: TEXT})
    schema = build_struct(MOVIE, cast_list=ArrayType(cast_member_schema))

    def migrate_department_field(credit: Column) -> Column:
        department = coalesce(
            credit["known_for_department"], credit[OLD_DEPARTMENT_FIELD]
        )
        return credit.withField("known_for_department", department).dropFields(
            OLD_DEPARTMENT_FIELD
        )

    movies = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    return movies.withColumn(
        "cast_list", transform("cast_list", migrate_department_field)
    )
