"""Registry of queries by name. Each takes a SparkSession and a directory of tables, which it does not modify."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import queries as analytics
from reelmill.graph import queries as graph
from reelmill.learning import queries as learning
from reelmill.plans import queries as plans
from reelmill.quality import queries as quality
from reelmill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, analytics, graph, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
