import pytest


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: int) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
