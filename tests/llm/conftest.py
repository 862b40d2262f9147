"""Shared data directory and Spark configuration fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Disable AQE coalescing and shrink Arrow batches to test partition and batch boundaries."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
