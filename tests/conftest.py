"""Shared fixtures: a local Spark session, the sample tables and a set of small edge-case tables."""

from __future__ import annotations

import os

import pytest
from cityvane.plans.defaults import get_crosswalks
from cityvane.session import build_session
from cityvane.sources.tables import Tables
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def crosswalks(awkward):
    return get_crosswalks(awkward)
