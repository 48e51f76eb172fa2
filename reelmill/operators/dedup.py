"""Deterministic deduplication to one row per key.

These functions use aggregates rather than windows: partial aggregation reduces a hot key to one row per task
before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending `order_by` order, nulls first. Null keys are grouped like any other."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending `order_by` order, where nulls sort first."""
    return _one_per_key(df, keys, order_by, max_by)


def nulls_last(*names: str) -> list[Column]:
    """Build `order_by` expressions that sort the named columns with nulls last."""
    return [expr for name in names for expr in (isnull(name), col(name))]


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    columns = df.columns
    value_struct = struct(*(name for name in columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_rest")
    )
    return deduplicated.select(
        *(name if name in keys else f"_rest.{name}" for name in columns)
    )
