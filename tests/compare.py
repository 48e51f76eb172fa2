"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    table: pa.Table = df.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            _to_sortable(value) for value in row if not isinstance(value, float | None)
        ]
        rounded = [f"{value:.6e}" for value in row if isinstance(value, float)]
        return [value is None for value in row], exact, rounded

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(df: DataFrame, expected) -> None:
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_column_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df.select(column))]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"got {df.columns}, expected {columns}"
    assert_same_rows(df, expected)


def _to_sortable(value):
    return repr(value) if isinstance(value, list | dict) else value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
