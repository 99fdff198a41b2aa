import os
from pathlib import Path

import pytest

from tests.settings import SMALL_JOB_CONF
from tests.tables import generate_edge_case_tables, write_tables
from tunewright.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("tests", "local[*]", SMALL_JOB_CONF)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample catalogs."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Generate an edge-case catalog with many nulls, ties, duplicates and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def catalog_of(tmp_path_factory):
    """Return a factory that writes a catalog and returns its path. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("catalog"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
