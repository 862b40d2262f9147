"""End-to-end load tests covering incremental runs, crash recovery and failure handling."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import create_feed_df, record, sale, create_sales_df
from tillbook import NothingToLoadError, Store, clean_with_report, load_csv, run_load
from tillbook.cluster import joins
from tillbook.operators import batches, cleaning, loading
from tillbook.operators.loading import (
    apply_corrections,
    insert_from_feed,
    insert_unseen,
)
from tillbook.operators.summary import merge_into_summary
from tillbook.plans import load, summaries
from tillbook.plans.report import (
    compute_control_totals,
    refresh_report,
    build_report_tables,
)
from tillbook.plans.run_log import get_logged_tally
from tillbook.plans.summaries import merge_new_sales_into_summary, rebuild_summary
from tillbook.sources.exports import CsvExport
from tillbook.sources.tables import Table

NOON = datetime(2025, 2, 1, 12)


def make_sale_record(transaction_id: int, day: str, amount: int, **overrides) -> dict:
    return record(
        transaction_id=str(transaction_id),
        sale_date=f"2025-01-{day}",
        quantity="1",
        price_per_unit=str(amount),
        **overrides,
    )


def test_incremental_loads_and_backfill(spark, store):
    # Per run: new feed records and the expected (batch size, stored rows, revenue, checkpoint day).
    runs = [
        (
            [
                make_sale_record(1, "01", 100),
                make_sale_record(2, "02", 50),
                make_sale_record(2, "02", 70),
            ],
            (3, 2, 150, 2),
        ),
        ([], (0, 2, 150, 2)),
        (
            [make_sale_record(3, "02", 10), make_sale_record(4, "03", 20)],
            (1, 3, 170, 3),
        ),
        ([make_sale_record(1, "04", 999)], (1, 3, 170, 4)),
        ([make_sale_record(5, "04 10:00:00", 5)], (1, 4, 175, 4)),
        ([], (1, 4, 175, 4)),
    ]
    records = []
    for i, (new_records, expected) in enumerate(runs):
        records += new_records
        run = run_load(
            create_feed_df(spark, *records),
            store,
            NOON + timedelta(i),
            with_report=False,
        )
        high_water_mark = store.high_water_mark()
        assert (
            run.batch_rows,
            run.stored_rows,
            run.stored_revenue,
            high_water_mark.day,
        ) == expected

    assert sorted(row.transaction_id for row in store.sales.read().collect()) == [
        1,
        2,
        4,
        5,
    ]
    assert store.quality_log.read().count() == 6
    assert_same_rows(
        store.history.read().select("run_id", "summary_scope").distinct().collect(),
        [
            (run_id, scope)
            for run_id in (1, 3, 4, 5, 6)
            for scope in ("batch", "cumulative")
        ],
    )

    late_df = create_feed_df(spark, make_sale_record(3, "02", 10))
    backfills = [
        run_load(late_df, store, NOON + timedelta(n), backfill=True) for n in (7, 8)
    ]
    assert [run.rows_inserted for run in backfills] == [1, 0]
    assert store.high_water_mark() == date(2025, 1, 4)
    assert store.report.read()["overview"].first().total_runs == 8


def test_load_recovers_from_failure_before_each_write(spark, tmp_path, monkeypatch):
    raw = create_feed_df(
        spark,
        make_sale_record(1, "01", 100),
        make_sale_record(2, "02", 50),
        make_sale_record(2, "03", 70),
        record(age=""),
    )
    baseline_store = Store(spark, str(tmp_path / "undisturbed"))
    run_load(raw, baseline_store, NOON, with_report=False)

    failed_outputs = []

    def fail_once_per_output(write):
        def wrapper(output, *args):
            if (name := Path(output.path).name) not in failed_outputs:
                failed_outputs.append(name)
                raise OSError("power cut")
            write(output, *args)

        return wrapper

    monkeypatch.setattr(Table, "_commit", fail_once_per_output(Table._commit))
    monkeypatch.setattr(CsvExport, "replace", fail_once_per_output(CsvExport.replace))
    root = str(tmp_path / "disturbed")
    while "checkpoint" not in failed_outputs:
        with pytest.raises(OSError, match="power cut"):
            run_load(raw, Store(spark, root), NOON, with_report=False)
        assert Store(spark, root).high_water_mark() is None
    assert len(failed_outputs) == 7

    for _ in range(2):
        run_load(raw, Store(spark, root), NOON, with_report=False)
        totals = compute_control_totals(Store(spark, root)).collect()
        assert_same_rows(totals, compute_control_totals(baseline_store).collect())
    assert Store(spark, root).last_run() == baseline_store.last_run()


@pytest.mark.parametrize("last_step", ["history", "audit"])
def test_restart_without_run_time_resumes_interrupted_run(
    spark, store, monkeypatch, last_step
):
    def fail_after_step(step: str) -> None:
        if step == last_step:
            raise OSError("power cut")

    clock = (NOON + timedelta(minutes=5 * attempt) for attempt in range(3))
    monkeypatch.setattr(load, "current_time", lambda: next(clock))
    raw = create_feed_df(
        spark, make_sale_record(1, "01", 100), make_sale_record(2, "02", 50)
    )
    with pytest.raises(OSError, match="power cut"):
        run_load(raw, store, on_written=fail_after_step)
    for _ in range(2):
        run_load(raw, Store(spark, store.root), with_report=False)

    runs = store.quality_log.read().select("run_timestamp", "rows_inserted")
    assert sorted(runs.collect()) == [(NOON, 2), (NOON + timedelta(minutes=10), 0)]
    assert store.history.read().select("run_id").distinct().count() == 1


def test_scheduled_runs_resume_from_persisted_state(spark, store):
    records = [
        make_sale_record(n // 2, f"0{n // 2}", 5, received_on=date(2025, 2, n))
        for n in (2, 3, 4)
    ]
    load.load_each_delivery(create_feed_df(spark, *records[:2]), store)
    load.load_each_delivery(create_feed_df(spark, *records), Store(spark, store.root))
    runs = store.quality_log.read().select(
        "run_id", "duplicate_rows_dropped", "stored_rows"
    )
    assert sorted(runs.collect()) == [(1, 0, 1), (2, 1, 1), (3, 1, 2)]


@pytest.mark.usefixtures("as_if_large")
def test_large_load_groups_only_records_with_duplicate_or_existing_ids(
    spark, store, monkeypatch
):
    input_counts = []

    def spy_on(deduplicate):
        return lambda df: input_counts.append(df.count()) or deduplicate(df)

    monkeypatch.setattr(cleaning, "first_copies", spy_on(cleaning.first_copies))
    monkeypatch.setattr(
        loading, "first_per_transaction", spy_on(loading.first_per_transaction)
    )
    store.sales.append(create_sales_df(spark, sale(3)))
    records = [make_sale_record(n, "02", 5, age="-0") for n in range(100)]
    raw = create_feed_df(spark, *records, records[1], make_sale_record(2, "03", 70))
    audit = run_load(raw, store, NOON, with_report=False)

    assert (
        audit.duplicate_rows_dropped,
        audit.rows_inserted,
        audit.stored_revenue,
    ) == (1, 99, 505)
    assert {str(row.age) for row in store.sales.read().collect()} == {"0.0", "30.0"}
    assert input_counts == [4, 3]


def test_scheduled_runs_check_only_late_records_against_history(
    spark, store, monkeypatch
):
    input_counts = []

    def spy_tally_growth(new_records, *args):
        input_counts.append(new_records.count())
        return batches.tally_growth(new_records, *args)

    monkeypatch.setattr(load, "tally_growth", spy_tally_growth)
    first = [
        make_sale_record(1, "01", 5),
        make_sale_record(2, "02 10:00:00", 5),
        make_sale_record(3, "xx", 5),
        make_sale_record(4, "09", -5),
    ]
    second = [
        *first,
        make_sale_record(5, "01", 5),
        *[make_sale_record(n, "03", 5) for n in range(6, 20)],
    ]
    raw = create_feed_df(
        spark, *first, *[row | {"received_on": date(2025, 2, 2)} for row in second]
    )
    load.load_each_delivery(raw, store)

    assert get_logged_tally(store.last_run()) == batches.count_feed_drops(raw)
    assert input_counts == [3]


def test_scheduled_runs_push_down_checkpoint_filter(spark, store, monkeypatch):
    plans = []

    def spy_prepare_batch(records, *args):
        plans.append(get_physical_plan(records, "formatted"))
        return batches.prepare_batch(records, *args)

    monkeypatch.setattr(load, "prepare_batch", spy_prepare_batch)
    monkeypatch.setattr(joins, "worth_narrowing", lambda table, keys: True)
    incomplete = [
        record(transaction_id=None),
        record(sale_date=None),
        record(gender=None),
    ]
    first = [
        make_sale_record(1, "02", 5),
        make_sale_record(2, "02 00:00:01", 5),
        *incomplete,
    ]
    second = [
        *first,
        *incomplete,
        make_sale_record(3, "02", 5),
        make_sale_record(4, "02 23:59:59", 5),
        make_sale_record(4, "03", 7),
    ]
    raw = create_feed_df(
        spark, *first, *[row | {"received_on": date(2025, 2, 2)} for row in second]
    )
    load.load_each_delivery(raw, store)

    audit = store.last_run()
    assert get_logged_tally(audit) == batches.count_feed_drops(raw)
    assert (audit.batch_rows, audit.rows_inserted, audit.stored_revenue) == (3, 1, 15)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(\w+,2025-01-02\)", plans[-1]
    )


def test_scheduled_runs_fail_on_null_delivery_date(spark, store):
    with pytest.raises(TypeError):
        load.load_each_delivery(
            create_feed_df(spark, record(), record(received_on=None)), store
        )
    assert store.last_run() is None


def test_report_refresh_includes_newly_inserted_sales(spark, store):
    run_load(create_feed_df(spark, record(quantity="4")), store, NOON)
    insert_from_feed(
        store.sales, create_feed_df(spark, record(transaction_id="2", quantity="50"))
    )
    refresh_report(store, NOON)
    assert store.report.read()["top_categories"].collect() == [(1, "Toys", 54)]
    assert store.report.read()["summary"].where("metric_value = 54").count() == 1


def test_each_run_overwrites_exports_in_place(spark, store):
    for n in (1, 2):
        run_load(
            create_feed_df(spark, make_sale_record(n, f"0{n}", 5)),
            store,
            with_report=False,
        )
    exports = sorted(Path(store.root, "exports").glob("[!.]*"))
    log, summary = (spark.read.csv(str(file), header=True) for file in exports)
    assert [row.run_id for row in log.collect()] == ["1", "2"]
    assert sorted(float(row.value) for row in summary.collect()) == [2, 5, 5, 10, 10]


def test_load_merges_only_inserted_sales_into_summary(spark, store, monkeypatch):
    store.sales.append(create_sales_df(spark, *map(sale, range(10, 20))))
    rebuild_summary(store, NOON)
    input_counts = []

    def spy_merge_into_summary(summary, new_sales, run_time):
        input_counts.append(new_sales.count())
        return merge_into_summary(summary, new_sales, run_time)

    monkeypatch.setattr(summaries, "merge_into_summary", spy_merge_into_summary)
    run = run_load(
        create_feed_df(
            spark, make_sale_record(1, "01", 5), make_sale_record(10, "01", 7)
        ),
        store,
        with_report=False,
    )
    assert (input_counts, run.stored_rows, run.stored_revenue) == ([1], 11, 105)


def test_different_input_with_same_run_time_creates_new_run(spark, store):
    for n in (1, 2):
        run = run_load(
            create_feed_df(spark, make_sale_record(n, f"0{n}", 5)),
            store,
            NOON,
            with_report=False,
        )
        assert (run.run_id, run.stored_rows) == (n, n)


def test_failed_runs_write_nothing(spark, store, tmp_path, caplog):
    with pytest.raises(NothingToLoadError, match="no records"):
        run_load(create_feed_df(spark), store)
    with pytest.raises(NothingToLoadError, match="survived"):
        run_load(create_feed_df(spark, record(age="-1")), store)
    with pytest.raises(ValueError, match="gender"):
        run_load(create_feed_df(spark, record()).drop("gender"), store)
    with pytest.raises(FileNotFoundError):
        load_csv(str(tmp_path / "absent.csv"), store)
    assert not Path(store.root).exists()
    assert "No record survived cleaning" in caplog.text


def test_report_failure_logs_warning_without_failing_load(
    spark, store, monkeypatch, caplog
):
    def fail_write(*_):
        raise OSError("report share is offline")

    monkeypatch.setattr(load, "write_report", fail_write)
    assert run_load(create_feed_df(spark, record()), store).rows_inserted == 1
    assert "report was not refreshed" in caplog.text


def test_delivery_without_valid_rows_is_skipped(spark, store):
    invalid_record = record(age="", received_on=date(2025, 1, 5))
    load.load_each_delivery(create_feed_df(spark, invalid_record, record()), store)
    [run] = store.quality_log.read().collect()
    assert (run.run_timestamp, run.total_rows_input) == (datetime(2025, 2, 1, 8), 2)


def test_incremental_summary_merge_matches_full_rebuild(spark, store):
    def create_clean_df(*records):
        return clean_with_report(create_feed_df(spark, *records)).rows

    def assert_merge_matches_rebuild(day: int):
        for _ in range(2):
            merge_new_sales_into_summary(store, NOON + timedelta(day))
        merged = store.summary.read().collect()
        rebuild_summary(store, NOON + timedelta(day))
        assert_same_rows(merged, store.summary.read().collect())

    insert_unseen(store.sales, create_clean_df(make_sale_record(1, "01", 100)))
    rebuild_summary(store, NOON)
    insert_unseen(
        store.sales,
        create_clean_df(
            make_sale_record(1, "05", 9), make_sale_record(2, "01", 50, gender="f")
        ),
    )
    assert_merge_matches_rebuild(day=1)
    apply_corrections(
        store.sales, create_clean_df(record(transaction_id="1", sale_date="2024-06-01"))
    )
    assert_merge_matches_rebuild(day=2)


def test_report_for_empty_store(store):
    tables = build_report_tables(store, NOON)
    assert tuple(tables.pop("overview").first()) == (0,) * 8 + (NOON,)
    assert all(table.isEmpty() for table in tables.values())
