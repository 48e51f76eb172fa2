"""Spark session helpers. Library functions accept any session; work that needs other settings runs in a clone."""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

# Keep the last value of a duplicate key in a JSON object. Without this setting, the object fails to parse.
ALLOW_DUPLICATE_JSON_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ALLOW_DUPLICATE_JSON_KEYS,
}

_ITERATIVE_SETTINGS = {
    # Iterative jobs manage their own partitioning. Replanning after every stage would often cost more than the stage.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Let identical stages share one generated class, and keep methods small enough for JIT compilation.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_BLOOM_FILTER_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
# Gives a false positive rate of about 2%.
_FILTER_BITS_PER_KEY = 8


def build_session(app_name: str = "reelmill") -> SparkSession:
    """Return the active session or create one. Master, catalog and storage credentials come from spark-submit."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=DEFAULTS).getOrCreate()
    )


def build_iterative_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a clone of `spark` tuned for running the same plan many times."""
    return _clone_session(
        spark,
        _ITERATIVE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )


def with_bloom_filters(df: DataFrame, keys: int) -> DataFrame:
    """Return `df` in a session where joins use Bloom filters to drop most unmatched rows before the shuffle.

    Spark builds the filter from the join side that has a predicate, sized for `keys` items and capped at 8 MB. By
    default it does so only when the scan is above 10 GB and the creation side is below 10 MB.
    """
    keys = max(keys, 1)
    limits = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": sys.maxsize,
        "expectedNumItems": keys,
        "numBits": _FILTER_BITS_PER_KEY * keys,
    }
    return with_session_settings(
        df,
        {
            f"{_BLOOM_FILTER_PREFIX}.{name}": str(limit)
            for name, limit in limits.items()
        },
    )


def with_session_settings(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Return `df` in a session configured with `settings`. A join or union runs in the session of its left side."""
    spark = df.sparkSession
    if all(spark.conf.get(key) == value for key, value in settings.items()):
        return df
    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return _clone_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone `spark` on the same SparkContext and apply `settings`. The original session is not modified."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in (spark.conf.getAll | settings).items():
        if inherited.get(key) != value and (
            key not in inherited or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session
