"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import samples
from tillbook import Store, get_session
from tillbook.cluster import joins, ordering


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, since results must be time zone independent."""
    spark_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its directory."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its directory."""
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SPLIT", 0)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_BLOCK", 3)
