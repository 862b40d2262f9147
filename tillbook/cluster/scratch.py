"""Working data in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Results that a job reads more than once are written there as Parquet. That cuts their lineage,
and they outlive any executor.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.cluster.files import HadoopFileSystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_application_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return shared_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {SHARED_DIR_SETTING} to a folder that all executors share")


def _get_application_dir(spark: SparkSession) -> str:
    parent = get_shared_dir(spark)
    if parent not in _application_dirs:
        _application_dirs[parent] = HadoopFileSystem(spark, parent).folder_until_exit(
            parent, "tillbook"
        )
    return _application_dirs[parent]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the ``with`` block when it exits.

    This keeps a long-running application, such as a streaming job, from filling the shared
    directory. DataFrames staged inside the block cannot be read afterwards.
    """
    parent = _get_application_dir(spark)
    with HadoopFileSystem(spark, parent).temporary_folder(parent, "scope") as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the :func:`scratch_scope` or on application exit."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet and return a DataFrame that reads it back."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and evaluate named aggregates over it in the same pass."""
    observation = Observation()
    return stage(df.observe(observation, *metrics)), observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    staged_df, metrics = stage_with_metrics(df, F.expr("count(*) AS row_count"))
    return staged_df, metrics["row_count"]
