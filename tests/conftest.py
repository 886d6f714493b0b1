"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cartmill.session import build_session, session_settings
from cartmill.storage.warehouse import Warehouse
from tests.odd_shop import generate_edge_case_tables
from tests.shop import LARGE_DATA_CONFIG, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory):
    """Factory that writes input tables (empty unless given) and returns their directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def warehouse(spark, output):
    return Warehouse.at(spark, str(output))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
