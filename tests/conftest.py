import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmill.schemas import TABLES
from reelmill.settings import ROWS_PER_KEY, SMALL_INPUT_BYTES, TILE_ROWS
from tests.builders import write_table
from tests.odd_tables import make_edge_case_tables

# Force small test inputs through the large-table code paths: salting, tiling and no broadcast joins.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES.key: "-1",
    ROWS_PER_KEY.key: "8",
    TILE_ROWS.key: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        # Results must not depend on the session time zone, so run the tests in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_INPUT_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def spark_that_shuffles(spark):
    """Return a session that treats every table as large without triggering hot-key handling."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES.key, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        write_table(data_dir, name, rows[::2])
        write_table(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)
