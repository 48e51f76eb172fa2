"""Measure Spark shuffle and I/O volume for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield task metrics populated on exit: `rows` and `bytes` (shuffle plus output writes) and `read` (input rows).

    Requires a Spark session in local mode.
    """
    registry = (
        spark._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )

    def get_total_written(unit: str) -> int:
        return sum(
            registry.counter(name).getCount()
            for name in (f"shuffle{unit}Written", f"{unit.lower()}Written")
        )

    metrics = SimpleNamespace()
    rows_before = get_total_written("Records")
    bytes_before = get_total_written("Bytes")
    rows_read_before = registry.counter("recordsRead").getCount()
    yield metrics
    metrics.read = registry.counter("recordsRead").getCount() - rows_read_before
    metrics.rows, metrics.bytes = (
        get_total_written("Records") - rows_before,
        get_total_written("Bytes") - bytes_before,
    )
