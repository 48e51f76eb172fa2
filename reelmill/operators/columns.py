"""Row-level transformations: schema conformance and conditional updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, schema: StructType) -> None:
    existing_columns = df.columns
    if missing := [name for name in schema.names if name not in existing_columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Nested fields are also matched by name."""
    require_columns(df, schema)
    selected = df.select(*schema.names)
    # The conversion rebuilds every array, so skip it when the schema already matches.
    return (
        selected
        if selected.schema.simpleString() == schema.simpleString()
        else selected.to(schema)
    )


def conform_allow_missing(df: DataFrame, schema: StructType) -> DataFrame:
    """Like `conform_to_schema`, but fill missing columns with nulls."""
    existing_columns = df.columns
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return conform_to_schema(df.withColumns(missing), schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer knows to be empty."""
    null_columns = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)


def update_where(
    df: DataFrame, condition: Column, assignments: dict[str, Column]
) -> DataFrame:
    """Update matching rows. As in SQL UPDATE, the condition and all new values are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
