"""Run Python functions over Arrow batches on the executors."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import tillbook

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each batch is copied several times off-heap, where executor memory is limited.
_BATCH_BYTES = 4 * 1024**2


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: Any
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield Arrow batches matching ``schema``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_arrays(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, one batch of values at a time."""
    _prepare_workers(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return F.arrow_udf(apply, from_arrow_type(return_type))(column)


def map_texts(
    text: Column, func: Callable[[bytes], Any], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text, materializing one text at a time."""
    return map_arrays(
        text.cast("binary"),
        lambda texts: pa.array([func(text.as_py()) for text in texts], return_type),
        return_type,
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Limit worker memory use unless already configured, and add this package to PYTHONPATH."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    import_root = str(Path(tillbook.__file__).parents[1])
    # Arrow's default allocator would retain memory from finished jobs for the worker's lifetime.
    worker_env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    python_paths = [
        entry for entry in worker_env.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    if import_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])
