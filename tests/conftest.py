from __future__ import annotations

import os
from pathlib import Path

import pytest

from citytide.session import create_local_session
from tests import rough_town
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    cores = int(os.environ.get("TEST_CORES", min(os.cpu_count(), 4)))
    # Use a session time zone with daylight saving time to expose unintended conversions of wall-clock timestamps.
    session = create_local_session(
        cores, {"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city(data_root) -> str:
    """Return the directory of sample tables for a city of about 120 zones."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    """Return a directory of small tables populated with edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **rough_town.generate_tables(seed=1)
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes input tables to a new directory and returns its path. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
