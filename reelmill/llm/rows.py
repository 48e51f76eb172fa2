"""Identify rows by content hash, without assuming unique ids, so that operators can work on narrow projections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from reelmill.operators.joins import salted_join


def fingerprint(*columns: Column) -> Column:
    """Return a non-null, collision-resistant 16-byte hash of the columns. Null is distinct from every other value."""
    strings = [column.cast("string") for column in columns]
    length_prefixed = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in strings
    ]
    return unhex(substring(sha2(concat(*length_prefixed), 256), 1, 32))


def all_columns(df: DataFrame) -> list[Column]:
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_key(df: DataFrame) -> Column:
    """Return the fingerprint of the entire row."""
    return fingerprint(*all_columns(df)).alias("row_key")


def document_key() -> Column:
    """Return the fingerprint of doc_id and text, so duplicate texts with different ids do not create a hot key."""
    return fingerprint(col("doc_id"), col("text")).alias("document")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct(*all_columns(df)).alias("row")


def join_full_rows(keys_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Join the full `row` from `source_df` to `keys_df` on `row_key`. This is the only shuffle of the wide rows."""
    deduplicated_df = source_df.select(
        row_key(source_df), row_struct(source_df)
    ).dropDuplicates(["row_key"])
    return salted_join(keys_df, deduplicated_df, ["row_key"])


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `select`, but stop the optimizer from inlining the expressions into later filters, lambdas and loops."""
    return df.select(inline(array(struct(*columns))))
