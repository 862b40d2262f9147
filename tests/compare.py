"""Helpers for comparing Spark results with reference SQL or expected rows, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillbook.sources.datasets import TABLE_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query against the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.execute(sql).df()


def load_sales(data_dir: str) -> pd.DataFrame:
    """Load ``stored_sales`` with a ``day`` column derived from the sale timestamp."""
    return fetch(data_dir, "SELECT *, sale_ts::DATE AS day FROM stored_sales")


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        dtypes = [
            (column[0], _SPARK_TYPES[str(column[1])]) for column in cursor.description
        ]
        expected = cursor.fetchall()
    assert actual_df.dtypes == dtypes, f"{actual_df.dtypes} are not {dtypes}"
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, tolerating float rounding error from long sums."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
