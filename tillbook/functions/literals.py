"""Build Spark literals and DataFrames from Python values without time zone conversion."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def date_literal(value: date | None) -> Column:
    """Return a ``DATE`` literal, or a null date for ``None``."""
    return F.expr(f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)")


def timestamp_literal(value: datetime) -> Column:
    """Return the wall-clock time of ``value`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'")


def create_dataframe(
    spark: SparkSession, schema: StructType, *rows: Mapping[str, Any]
) -> DataFrame:
    """Create a small, possibly empty DataFrame. Columns missing from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
