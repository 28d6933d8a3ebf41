"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from fundatlas.session import build_session
from tests.support.settings import SHORT_RUN_CONF, paths_for_huge_inputs
from tests.support.tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        **SHORT_RUN_CONF,
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "2g",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "input tables")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def nothing_is_small(spark):
    with paths_for_huge_inputs(spark):
        yield
