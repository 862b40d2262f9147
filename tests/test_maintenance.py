"""Test corrections and revalidation of stored sales, and small-file compaction."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.samples import create_feed_df, record, sale, create_sales_df
from tillbook import (
    CleaningRules,
    Limits,
    Store,
    compact_store,
    revalidate_sales,
    run_corrections,
)
from tillbook.functions.literals import create_dataframe
from tillbook.plans.summaries import (
    rebuild_summary,
    get_stored_totals,
    summary_is_current,
)

NOON = datetime(2025, 2, 1, 12)


def test_corrections_update_summary_and_are_idempotent(spark, store):
    store.sales.append(create_sales_df(spark, sale(1), sale(2)))
    rebuild_summary(store, NOON)
    raw = create_feed_df(
        spark, record(), record(quantity="3"), record(transaction_id="3")
    )

    assert run_corrections(raw, store, NOON) == {"updated": 1, "inserted": 1}
    manifests = store.sales.manifest(), store.summary.manifest()
    assert run_corrections(raw, store, NOON) == {"unchanged": 2}
    assert (store.sales.manifest(), store.summary.manifest()) == manifests
    assert summary_is_current(store)
    assert get_stored_totals(store) == (3, 30 + 10 + 20)


def test_corrections_rewrite_only_changed_partitions(spark, store):
    unchanged_sale = sale(2, "2025-01-02", quantity=2.0)
    store.sales.append(create_sales_df(spark, sale(1), unchanged_sale))
    run_corrections(
        create_feed_df(spark, record(transaction_id="2"), record(transaction_id="3")),
        store,
    )
    assert store.sales.only_grew_since(1)

    run_corrections(create_feed_df(spark, record(), record(transaction_id="2")), store)
    files = [
        f
        for folder in store.sales.current_folders()
        for f in Path(folder).rglob("*.parquet")
    ]
    assert sorted(spark.read.parquet(*map(str, files)).toPandas().transaction_id) == [
        1,
        2,
        3,
    ]
    [replaced_folder] = store.sales.unused_folders()
    assert replaced_folder.endswith("sale_year=2024/sale_month=1")


def test_interrupted_revalidation_completes_on_retry(spark, store, monkeypatch):
    def fail_write(*_):
        raise OSError("power cut")

    store.sales.append(
        create_sales_df(spark, sale(1, age=15.0), sale(2, age=16.0), sale(3))
    )
    rules = CleaningRules(age=Limits(16, 100))
    monkeypatch.setattr(store.sales, "replace_partitions", fail_write)
    with pytest.raises(OSError, match="power cut"):
        revalidate_sales(store, rules, NOON)
    for _ in range(2):
        revalidate_sales(Store(spark, store.root), rules, NOON)

    age_groups = store.sales.read().select("transaction_id", "age_group")
    assert sorted(age_groups.collect()) == [(2, "<18"), (3, "26-35")]
    quarantined = store.quarantined_sales.read().select(
        "transaction_id", "age_group", "failed_fields"
    )
    assert quarantined.collect() == [(1, "26-35", "age")]
    assert (store.sales.manifest().version, get_stored_totals(store)) == (2, (2, 20))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, store
):
    for run_id, day in enumerate(
        ["2024-01-02", "2024-01-03", "2024-01-04", "2024-02-01"]
    ):
        store.sales.append(create_sales_df(spark, sale(run_id, day)))
        store.quality_log.append(
            create_dataframe(spark, store.quality_log.schema, {"run_id": run_id})
        )
    rebuild_summary(store, NOON)
    tables = (store.sales, store.summary, store.quality_log)
    rows_before = [table.read().collect() for table in tables]

    assert compact_store(store, max_writes=4) == []
    assert compact_store(store) == ["sale_year=2024/sale_month=1"]
    assert [len(table.current_folders()) for table in tables] == [2, 1, 1]
    assert summary_is_current(store)
    for table, rows in zip(tables, rows_before, strict=True):
        assert_same_rows(table.read().collect(), rows)
