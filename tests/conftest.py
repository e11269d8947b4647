import os

import pytest

from stridelake.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; tests require TEST_DATA_DIR to be set."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="stridelake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")
