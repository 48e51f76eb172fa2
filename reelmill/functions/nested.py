"""Column expressions for arrays of structs, such as a movie's cast and crew."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
)


def select_fields(structs: Column | str, field_names: Sequence[str]) -> Column:
    """Select the named fields from each element. Null elements stay null and keep their positions."""
    return transform(
        structs,
        lambda item: when(
            item.isNotNull(), struct(*(item[name].alias(name) for name in field_names))
        ),
    )


def zip_fields(structs: str, field_names: Sequence[str]) -> Column:
    """Like `select_fields`, but a null element becomes a struct of nulls.

    This allows nested column pruning in the Parquet scan, which Spark cannot apply through a lambda.
    """
    return arrays_zip(*(col(f"{structs}.{name}").alias(name) for name in field_names))


def size_or_zero(items: Column | str) -> Column:
    return coalesce(array_size(items), lit(0))


def has_items(items: Column | str) -> Column:
    """Return whether the array is neither null nor empty."""
    return size_or_zero(items) > 0


def empty_to_null(items: Column) -> Column:
    return when(has_items(items), items)
