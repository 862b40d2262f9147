"""Helpers for building and checking small synthetic test corpora."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "row row_no document queue content position fingerprint ids size hits _block".split()


def table(spark: SparkSession, schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return table(spark, _DOCUMENTS_SCHEMA, rows)


def prose(random: Random, words: int) -> str:
    syllables = "ka lo mi ne su tor an el is ur bé".split()
    stems = (
        "".join(random.choices(syllables, k=random.randint(1, 3))) for _ in range(words)
    )
    return " ".join(stem + random.choice(["", "", "", "."]) for stem in stems)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        assert actual_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(actual_df.collect(), cursor.fetchall())
