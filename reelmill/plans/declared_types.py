"""Convert the movie table for consumers whose schema declares every numeric column as a double."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from reelmill.functions.dates import parse_instant
from reelmill.operators.columns import conform_to_schema
from reelmill.schemas import DATE_COLUMNS, DECLARED_MOVIE, JSON_KEYS
from reelmill.sources.generations import replace_parquet
from reelmill.sources.lake import type_snapshot_dates


def with_declared_types(snapshot: DataFrame) -> DataFrame:
    """Cast a lake snapshot to the declared schema and add audit columns for lossy conversions.

    `source_id` is the original id, `id_exact` indicates whether the double still equals it, and `bad_dates`
    counts the unparseable date strings.
    """
    created_invalid, release_invalid = (
        isnotnull(name) & parse_instant(col(name)).isNull() for name in DATE_COLUMNS
    )
    audit_columns = {
        "source_id": col("id"),
        "id_exact": fits_double(col("id")),
        "bad_dates": created_invalid.cast("int") + release_invalid.cast("int"),
    }
    renamed = type_snapshot_dates(
        snapshot.withColumns(audit_columns)
    ).withColumnsRenamed(JSON_KEYS)
    return renamed.select(
        *(col(field.name).cast(field.dataType) for field in DECLARED_MOVIE),
        *audit_columns
    )


def write_declared(converted: DataFrame, path: str) -> None:
    replace_parquet(conform_to_schema(converted, DECLARED_MOVIE), path)


def fits_double(int_col: Column) -> Column:
    """Check whether an integer is exactly representable as a double."""
    as_double = int_col.cast("double")
    # The maximum bigint rounds up to 2^63, and the saturating cast back would hide the precision loss.
    return (as_double < float(2**63)) & (as_double.try_cast("bigint") == int_col)
