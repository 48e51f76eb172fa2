"""Readiness checks for stage inputs. Waiting and retrying are left to the scheduler."""

from pyspark.sql import Column, DataFrame, SparkSession

from reelmill.sources import files


class MissingInputError(FileNotFoundError):
    """Raised when a stage starts before its input is complete."""


def dataset_ready(spark: SparkSession, path: str) -> bool:
    """Return True for a file, or for a folder that has content and no write in progress."""
    if not files.exists(spark, path):
        return False
    if files.is_file(spark, path) or files.exists(spark, f"{path}/_SUCCESS"):
        return True
    return (
        not files.exists(spark, f"{path}/_temporary")
        and files.total_bytes(spark, path) > 0
    )


def require_dataset(spark: SparkSession, path: str, description: str) -> None:
    if not dataset_ready(spark, path):
        raise MissingInputError(f"{description} is missing or incomplete: {path}")


def has_matching_rows(df: DataFrame, condition: Column) -> bool:
    """Return True if any row satisfies `condition`, stopping at the first match."""
    return not df.filter(condition).isEmpty()
