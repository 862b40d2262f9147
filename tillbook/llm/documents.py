"""Shared helpers for corpus operators: text access, document keys and row nesting.

A document table has ``doc_id`` and ``text``, plus ``source`` if an operator requires it. Any other
columns are allowed. Operators work on narrow projections with their own column names to avoid
collisions. An input column with the same name as an operator's output is overwritten.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
# Chunk size, in bytes or characters, for converting text to Python objects or arrays.
STRETCH = 2**18
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*+" % STRETCH, re.DOTALL)


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def word_stretches(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of UTF-8 ``text`` in chunks of bounded size, never splitting a word."""
    return (chunk[0].split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text))


def document_key() -> Column:
    """Return a compact, non-null key that is shared only by duplicates of the same row.

    The key sorts by ``doc_id``, with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def nest_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a struct named ``row`` and add ``extra_columns`` alongside it."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_rows(df: DataFrame, *output_columns: str) -> DataFrame:
    """Restore the columns nested by :func:`nest_rows`, followed by ``output_columns``."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in names], *output_columns
    )


def filter_by_document_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df`` for each :func:`document_key` in ``keys_df.document``."""
    # Matching the key types exactly lets the join reuse the deduplication shuffle.
    key = document_key().cast(keys_df.schema["document"].dataType)
    deduplicated_df = nest_rows(docs_df, document=key).dropDuplicates(["document"])
    return unnest_rows(
        deduplicated_df.join(keys_df.select("document"), "document", "left_semi")
    )
