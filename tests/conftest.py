import os

import pytest

from straphanger.operators.joins import BROADCAST_BYTES_SETTING
from straphanger.operators.ordered_groups import MIN_SLICE_ROWS_CONF_KEY
from straphanger.session import build_session
from tests import builders
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose code that applies the session time zone to local timestamps.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On inputs this small, compilation takes longer than execution.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: split groups into slices and disable broadcast joins."""
    large_input_conf = {
        MIN_SLICE_ROWS_CONF_KEY: "8",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_input_conf):
        yield


@pytest.fixture(params=["as_small", "as_large"])
def either_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "as_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("odd"), builders.odd_tables())


@pytest.fixture(scope="session")
def learnable_tables(spark, tmp_path_factory):
    tables = builders.odd_tables() | {"roster": builders.make_learnable_roster()}
    return builders.write_tables(tmp_path_factory.mktemp("learnable"), tables)
