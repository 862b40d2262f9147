"""Tests for exact deduplication against reference SQL and hand-computed duplicate groups."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_matches_sql, create_documents_df
from tillbook.llm import exact_dedup, queries, sql
from tillbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def collect_dedup_results(docs) -> Counter:
    return Counter(row[:4] for row in find_exact_duplicates(docs).collect())


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    groups_df = queries.exact_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(groups_df, sql.EXACT_DUPLICATE_GROUPS, corpus_dir)


@pytest.mark.usefixtures("small_tasks")
def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "\t\x0b\x0c"),
        (4, "a b"),
        (5, "ab\n"),
        (None, "a\rb"),
    ]
    rows += [
        (6, "a\N{NO-BREAK SPACE}b"),
        (7, long_text + "x"),
        (8, long_text + "y"),
        *[(9, "same")] * 30,
    ]
    docs = create_documents_df(spark, rows)
    assert collect_dedup_results(docs) == Counter(
        [
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
            (4, 4, 3, True),
            (5, 4, 3, False),
        ]
        + [(None, 4, 3, False), (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True)]
        + [(9, 9, 30, True), *[(9, 9, 30, False)] * 29]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 4, 6, 7, 8, 9]


@pytest.mark.usefixtures("small_tasks")
def test_handles_hash_collisions_and_hot_keys_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    docs = create_documents_df(
        spark, [(n, f"{'shared opening ' * 5}{n % 3}") for n in range(300)]
    )
    assert collect_dedup_results(docs) == Counter(
        (n, n % 3, 100, n < 3) for n in range(300)
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
