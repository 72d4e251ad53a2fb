import os
from pathlib import Path

import pytest

from tallyhouse.session import get_session, session_settings
from tests.odd_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Tests inspect their stages, and beyond 1,000 Spark evicts even recently skipped ones.
            "spark.ui.retainedStages": "100000",
            # Use a zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def given_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(params=["given_dir", "odd_dir"])
def data_dir(request) -> Path:
    return request.getfixturevalue(request.param)
