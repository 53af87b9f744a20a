import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Keep multiple shuffle partitions even on tiny inputs, so tests cross partition boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
