import os
import tempfile

import pytest

from siteworks.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="siteworks-test-")
    session = build_session(
        master="local[4]", app="siteworks-tests", shuffle_partitions=4,
        conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g",
              "spark.sql.autoBroadcastJoinThreshold": "10485760"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
