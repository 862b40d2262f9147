"""Streams that fail in the middle of a batch, and streams over real folders."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_matches_sql, get_physical_plan
from tests.samples import HEADER, sale, create_sales_df
from tillbook.cluster import joins
from tillbook.queries import streams
from tillbook.queries.sql import render_sql
from tillbook.sources.csv_lines import scan_files
from tillbook.sources.tables import Table
from tillbook.streaming import feed, replay, sales


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (streams.stream_csv_files, {"file_audit"}),
        (streams.stream_quality_counters, {"seen_records", "delivery_counters"}),
        (streams.stream_summary, {"sales", "summary"}),
        (streams.stream_customer_totals, {"customer_profiles"}),
    ],
)
def test_a_batch_that_fails_after_a_write_counts_once(
    spark, awkward_dir, monkeypatch, query, tables
):
    commit = Table._commit
    deliver = replay._deliver
    crashed = set()

    def crash_after_second_write(table, *arguments):
        commit(table, *arguments)
        if table.manifest().version == 2:
            crashed.add(Path(table.path).name)
            raise OSError("power cut")

    def start_until_it_succeeds(start, *folders):
        while True:
            stream = start(*folders)
            try:
                stream.awaitTermination()
            except StreamingQueryException as error:
                assert "power cut" in str(error)
            else:
                return stream

    monkeypatch.setattr(Table, "_commit", crash_after_second_write)
    monkeypatch.setattr(
        replay,
        "_deliver",
        lambda spark, root, start: deliver(
            spark, root, partial(start_until_it_succeeds, start)
        ),
    )
    assert_matches_sql(
        query(spark, awkward_dir), render_sql(query.__name__), awkward_dir
    )
    assert crashed == tables


def test_a_small_batch_writes_only_the_profiles_that_it_changes(spark, store):
    history = create_sales_df(
        spark, *[sale(n, customer_id=f"C{n % 500}") for n in range(530)]
    )
    arrival = F.expr("greatest(transaction_id DIV 10 - 49, 0)")
    replay.replay_rows(history, arrival, store, sales.start_customer_profiles)

    writes = sorted(Path(store.root, "customer_profiles").glob("write=*"))
    assert [spark.read.parquet(str(folder)).count() for folder in writes] == [
        500,
        10,
        10,
        10,
    ]
    profiles = sales.customer_profiles(store)
    assert sorted(profiles.groupBy("transactions").count().collect()) == [
        (1, 470),
        (2, 30),
    ]


def test_a_replay_deals_rows_to_arrivals_without_sorting(spark, store, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    write, open_files = DataFrameWriter.parquet, {}

    def note_and_write(writer, path, **options):
        open_files[Path(path).name] = int(spark.conf.get(setting))
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_and_write)
    replay.replay_rows(
        samples.create_feed_df(spark, samples.record()),
        F.lit(0),
        store,
        feed.start_load,
    )
    assert open_files.pop("waiting") > 3
    assert set(open_files.values()) == {0}


def test_a_large_batch_is_counted_by_more_tasks(spark, store, monkeypatch):
    append, plans = Table.append, []

    def note_and_append(table, rows):
        plans.append(get_physical_plan(rows))
        append(table, rows)

    monkeypatch.setattr(Table, "append", note_and_append)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_TASK", 10)
    raw = samples.create_feed_df(
        spark, *[samples.record(transaction_id=str(n % 100)) for n in range(130)]
    )
    replay.replay_rows(raw, F.lit(0), store, feed.start_delivery_counters)

    assert ", 13), ENSURE_REQUIREMENTS" in plans[0]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert feed.delivery_counters(store).read().first().duplicate_rows_dropped == 30


def test_outdated_profiles_are_folded_away(spark, store):
    history = create_sales_df(spark, *map(sale, range(4)))
    replay.replay_rows(
        history, F.col("transaction_id"), store, sales.start_customer_profiles
    )
    assert sales._get_profile_versions_table(store).read().count() <= 2
    assert sales.customer_profiles(store).first().transactions == 4


def test_a_running_stream_picks_up_new_files(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    arrivals = scan_files(spark.readStream, str(inbox))
    progress = str(tmp_path / "progress")
    stream = feed.start_file_audit(arrivals, store, progress, interval="0 seconds")
    # Made-up deliveries: one without records and one with a repeated sale.
    line = f"1,{datetime(2025, 1, 2)},C1,Male,30,Toys,2,10,20"
    try:
        for name, lines in {"a.csv": [HEADER], "b.csv": [HEADER, line, line]}.items():
            (tmp_path / name).write_text("\n".join(lines))
            (tmp_path / name).rename(inbox / name)
            stream.processAllAvailable()
    finally:
        stream.stop()
    audit = feed.file_audit(store).read().orderBy("file_name")
    found = audit.select("status", "duplicate_rows_dropped").collect()
    assert found == [("empty", None), ("ok", 1)]
