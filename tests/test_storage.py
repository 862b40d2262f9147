"""Tests for tables, exports and scratch storage."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, LongType

from tests.compare import assert_same_rows
from tests.samples import create_feed_df, record, sale, create_sales_df
from tillbook.cluster import scratch
from tillbook.operators.loading import upsert
from tillbook.plans.run_log import audit_feed
from tillbook.plans.summaries import rebuild_summary
from tillbook.schemas import QUALITY_LOG, SUMMARY, table_schema
from tillbook.session import run_concurrently
from tillbook.sources.tables import Table, TableSet

NOON = datetime(2025, 4, 1, 12)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    schema = table_schema(id=LongType(), part=IntegerType())
    return Table(spark, str(tmp_path / "table"), schema, ["part"])


def rows(spark, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS given(id, part)")


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def create_failing_df(spark):
    return spark.range(4).selectExpr(
        "IF(id = 3, raise_error('disk full'), id) AS id", "1 AS part"
    )


def test_append_matches_columns_by_name(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.append(rows(spark, "(1, 10)"))
    snapshot_df = table.read()
    table.append(rows(spark, "(2, 20)").selectExpr("'extra' AS note", "part", "id"))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
    assert collect_sorted_rows(table.added_since(1)) == [(2, 20)]
    assert collect_sorted_rows(snapshot_df) == [(1, 10)]


def test_reopened_table_reads_latest_version(spark, table):
    for i in range(5):
        table.replace(rows(spark, f"({i}, 1)"), number=i)
        reopened = Table(spark, table.path, table.schema, table.partition_by)
        assert reopened.manifest().notes == {"number": i}
    assert collect_sorted_rows(reopened.read()) == [(4, 1)]
    assert len(table.unused_folders()) == 4


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(rows(spark, "(1, 10)"))
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="disk full"):
            write(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_upsert_rewrites_only_affected_partitions_and_keeps_imported_files(
    spark, table, tmp_path
):
    source_path = str(tmp_path / "original")
    rows(spark, "(1, 10), (2, 20), (3, 20), (4, 30)").to(table.schema).write.parquet(
        source_path
    )
    table.start_from(source_path)
    for _ in range(2):
        upsert(table, rows(spark, "(1L, 40), (2L, 20), (5L, 30)"), ["id"])
        assert collect_sorted_rows(table.read()) == [
            (1, 40),
            (2, 20),
            (3, 20),
            (4, 30),
            (5, 30),
        ]
    assert spark.read.parquet(source_path).count() == 4
    [write_dir] = Path(table.path).glob("write=*")
    assert collect_sorted_rows(spark.read.parquet(str(write_dir))) == [(1, 40), (5, 30)]
    for unsupported_call in (lambda: table.added_since(1), table.current_folders):
        with pytest.raises(ValueError, match="replaced"):
            unsupported_call()


def test_upsert_preserves_unmatched_rows_with_null_or_duplicate_keys(
    spark, table, tmp_path
):
    source_path = str(tmp_path / "original")
    existing_df = rows(
        spark, "(1, NULL), (2, NULL), (3, -5), (4, -5), (4, -5), (NULL, -5), (5, 7)"
    )
    existing_df.to(table.schema).write.parquet(source_path)
    table.start_from(source_path)
    changes_df = upsert(table, rows(spark, "(1L, 8), (3L, 8), (NULL, 8)"), ["id"])
    assert dict(changes_df.collect()) == {1: "updated", 3: "updated", None: "inserted"}
    unchanged_rows = [(2, None), (4, -5), (4, -5), (None, -5), (5, 7)]
    assert Counter(table.read().collect()) == Counter(
        [*unchanged_rows, (1, 8), (3, 8), (None, 8)]
    )


def test_fully_superseded_write_folders_become_unused(spark, table):
    for part in range(3):
        upsert(table, rows(spark, f"(1L, 1{part}), (2L, 2{part})"), ["id"])
    assert (len(table.current_folders()), len(table.unused_folders())) == (1, 2)


def test_start_from_rejects_existing_table(spark, table):
    table.append(rows(spark, "(1, 10)"))
    with pytest.raises(FileExistsError):
        table.start_from("elsewhere")


def test_table_set_replace_is_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"))
    tables.replace({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(PySparkException, match="disk full"):
        tables.replace({"a": spark.range(5), "b": create_failing_df(spark)})
    assert {name: df.count() for name, df in tables.read().items()} == {"a": 1, "b": 2}
    tables.replace({"c": spark.range(3)})
    assert list(tables.read()) == ["c"]


def test_summary_export_round_trips(spark, store):
    assert store.exported_summary().count() == 0
    labels = ["", " ", '""', '"', "None", "a,b", "a\\", '\\"', " pad\t", "#1", "茶器"]
    labels += ["a\nb", "a\r\nb", "\r"]
    sales = [
        sale(n, product_category=label, quantity=0.1 * n)
        for n, label in enumerate(labels)
    ]
    store.sales.append(create_sales_df(spark, *sales))
    rebuild_summary(store, NOON)
    store.export_summary()
    assert collect_sorted_rows(store.exported_summary()) == collect_sorted_rows(
        store.summary.read().select(*SUMMARY.names)
    )
    export_path = Path(store.summary_export.path)
    assert export_path.read_bytes().startswith(
        b"summary_date,metric,dimension,value,run_timestamp\n"
    )
    assert export_path.read_bytes().endswith(b",2025-04-01 12:00:00\n")


def test_quality_log_export_has_single_header_and_no_duplicate_runs(spark, store):
    for records in ([record()], [record()], [record(), record()]):
        audit_feed(create_feed_df(spark, *records), store, NOON)
    export_path = Path(store.quality_log_export.path)
    assert export_path.read_text().splitlines() == [
        ",".join(QUALITY_LOG.names),
        "1,1,0,0,0,0,1,0,2025-04-01 12:00:00",
        "2,2,1,0,0,0,1,1,2025-04-01 12:00:00",
    ]


def test_high_water_mark_can_be_set_and_cleared(store):
    assert store.high_water_mark() is None
    for day in (date(2025, 1, 2), None):
        store.save_high_water_mark(day)
        assert store.high_water_mark() == day


def test_staging_writes_to_shared_dir(spark):
    staged_df, row_count = scratch.stage_with_count(spark.range(3))
    assert_same_rows(staged_df.collect(), [(i,) for i in range(row_count)])
    assert all(scratch.get_shared_dir(spark) in file for file in staged_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_staged_file() -> Path:
        return Path(urlparse(scratch.stage(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_staged_file()
    with pytest.raises(OSError, match="power cut"), scratch.scratch_scope(spark):
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, create_staged_file),
        ]
        assert all(file.exists() for file in scoped_files)
        raise OSError("power cut")
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and create_staged_file().exists()


def test_shared_dir_must_be_configured_on_cluster():
    def create_mock_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_dir(create_mock_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(create_mock_session({}))
