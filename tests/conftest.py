import os

import pytest

from tests.support.spark import build_test_session
from tests.support.tables import write_dataset
from tests.support.tangled import generate_dirty_tables


@pytest.fixture(scope="session")
def spark():
    return build_test_session()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tangled_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("tangled"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes lists of rows to a dataset folder; omitted tables are empty."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("data"), tables)
