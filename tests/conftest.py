import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from wattwise.session import local_session

    session = local_session(cores=8, partitions=8, app="wattwise-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattwise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")
