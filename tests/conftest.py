"""Fixtures shared by all tests."""

import pytest

from tests.support import get_sample_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample dataset with about 100 stocks."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    """Return the path to the sample dataset with about 10 stocks."""
    return get_sample_dir("sf0.001")


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
