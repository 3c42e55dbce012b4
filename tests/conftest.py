import os
import tempfile

import pytest

from gridiron.session import get_session


def _data_dir() -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return base.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app="gridiron-tests",
                          spark_sql_shuffle_partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridiron-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridiron-test-")
