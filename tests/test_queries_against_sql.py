"""Tests that each query with reference SQL returns the same result as DuckDB.

Each runs on sample data, on edge-case data with hot-key splitting enabled, and on empty tables. Queries without
reference SQL run only on empty tables and must return no rows.
"""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reelmill.registry import QUERIES
from tests.compare import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [
    (name, dataset) for dataset in ("sample", "odd") for name in QUERIES_WITH_SQL
] + [(name, "empty") for name in QUERIES]


def check(name: str, spark: SparkSession, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark, spark_at_scale, sample_dir, odd_dir, empty_dir):
    """Run all selected checks concurrently, since a single small query leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (spark_at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, dataset): pool.submit(check, name, *inputs[dataset])
            for name, dataset in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
