"""Test the physical plan properties that determine how queries scale."""

import re
from datetime import datetime

import pytest

from tests.compare import get_physical_plan
from tests.samples import HEADER, create_feed_df, record, sale, create_sales_df
from tillbook.cluster import joins
from tillbook.operators import feed_audit
from tillbook.operators.cleaning import classify_records
from tillbook.operators.loading import prefilter_stored_ids, upsert
from tillbook.operators.panels import SalesPanels
from tillbook.operators.slices import Slices, create_single_slice
from tillbook.operators.summary import summarise
from tillbook.queries import analytics, audits, cleaning, dashboard
from tillbook.sources.csv_feed import inspect_files, read_delivery
from tillbook.sources.csv_lines import read_lines
from tillbook.sources.datasets import read_table


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.typed_sales, 0),
        (dashboard.slice_sales, 0),
        (cleaning.clean_sales_with_report, 1),
        (audits.total_mismatches, 1),
        (cleaning.top_categories_from_raw, 2),
    ],
)
def test_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, awkward_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("- Exchange ") == shuffles
    assert not re.search("Python|Pandas|NestedLoop|Cartesian", plan)


def test_each_field_is_parsed_once(spark, awkward_dir):
    assert (
        get_physical_plan(cleaning.clean_sales_with_report(spark, awkward_dir)).count(
            "RLIKE(age#"
        )
        == 1
    )


def test_csv_deduplication_uses_hash_aggregate(spark, tmp_path):
    (tmp_path / "shop.csv").write_text(f"{HEADER}\n1\n")
    plan = get_physical_plan(
        classify_records(read_delivery(spark, str(tmp_path)).as_feed())
    )
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_csv_inspection_does_not_sort_before_shuffle(spark, tmp_path, awkward_dir):
    (tmp_path / "shop.csv").write_text(f"{HEADER}\n1\n")
    for lines in (
        read_lines(spark, str(tmp_path)),
        read_table(spark, awkward_dir, "csv_lines"),
    ):
        pre_shuffle_plan = get_physical_plan(inspect_files(lines)).rpartition(
            "Exchange"
        )[2]
        assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_summary_uses_single_scan_of_five_columns(spark, awkward_dir):
    summary = summarise(
        read_table(spark, awkward_dir, "stored_sales"), datetime(2025, 1, 1)
    )
    [columns] = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(summary, "formatted")
    )
    assert len(columns.split(",")) == 5


@pytest.mark.parametrize(
    "panel", [None, "monthly_revenue", "slice_kpis", "age_histogram"]
)
def test_slice_filter_is_pushed_down_and_prunes_partitions(spark, store, panel):
    store.sales.append(
        create_sales_df(spark, sale(1), sale(2, "2024-06-01"), sale(3, gender="F"))
    )
    sales = store.sales.read()
    slice_df = create_single_slice(spark, gender="Male", months=(1, 3))
    result = (
        SalesPanels(sales, slice_df).by_name()[panel]()
        if panel
        else Slices(slice_df).tag(sales)
    )
    scans = re.findall(
        r"/sales/write=.*\n(.*)\n(.*)", get_physical_plan(result, "formatted")
    )
    assert scans and result.count() == 1
    for partition_filters, pushed_filters in scans:
        assert re.search(r"PartitionFilters: .*sale_month#\d+ <= 3", partition_filters)
        assert re.search(r"PushedFilters: .*EqualTo\(gender,Male\)", pushed_filters)


def test_histograms_share_materialised_counts(spark, awkward_dir):
    sales = read_table(spark, awkward_dir, "stored_sales")
    panels = SalesPanels(sales, create_single_slice(spark), share_cells=True)
    input_files = set(panels.age_histogram().inputFiles())
    assert input_files == set(panels.order_value_histogram().inputFiles())
    assert input_files and input_files.isdisjoint(sales.inputFiles())


def test_prefilter_pushes_down_batch_id_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "worth_narrowing", lambda table, keys: True)
    spark.range(100_000).selectExpr("nullif(id, 0) AS id").write.parquet(
        str(tmp_path / "seen")
    )
    batch = spark.range(200).selectExpr("IF(id = 0, NULL, id + 90000 * (id % 2)) AS id")
    filtered = joins.prefilter_by_keys(
        spark.read.parquet(str(tmp_path / "seen")), batch, ["id"]
    )
    [pushed_filters] = re.findall(
        "PushedFilters: .*", get_physical_plan(filtered, "formatted")
    )
    assert sorted(map(int, re.findall(r"id,(\d+)", pushed_filters))) == [
        2,
        198,
        90001,
        90111,
        90113,
        90199,
    ]
    assert filtered.count() == 200


def test_staged_and_unstaged_prefilters_use_same_key_ranges(
    spark, tmp_path, monkeypatch
):
    def get_pushed_bounds(df):
        return sorted(
            re.findall(r"OrEqual\(id,(\d+)", get_physical_plan(df, "formatted"))
        )

    monkeypatch.setattr(joins, "worth_narrowing", lambda table, keys: True)
    spark.range(100_000).selectExpr("nullif(id, 0) AS id").write.parquet(
        str(tmp_path / "seen")
    )
    table = spark.read.parquet(str(tmp_path / "seen"))
    batch = spark.range(200).selectExpr("IF(id = 0, NULL, id + 90000 * (id % 2)) AS id")
    for keys in (batch.union(batch), batch.selectExpr("INT(id) AS id"), batch.limit(0)):
        staged, filtered = joins.stage_and_prefilter(table, keys, ["id"])
        assert get_pushed_bounds(filtered) == get_pushed_bounds(
            joins.prefilter_by_keys(table, keys, ["id"])
        )
        assert (staged.count(), filtered.count()) == (
            keys.count(),
            keys.distinct().count(),
        )


def test_upsert_counts_keys_during_staging(spark, store, monkeypatch):
    captured_counts = []
    original_key_ranges = joins._key_ranges

    def spy_key_ranges(keys, key, *counts):
        captured_counts.extend(counts)
        return original_key_ranges(keys, key, *counts)

    monkeypatch.setattr(joins, "worth_narrowing", lambda table, keys: True)
    monkeypatch.setattr(joins, "_key_ranges", spy_key_ranges)
    upsert(
        store.sales,
        create_sales_df(spark, sale(1), sale(2), sale(300)),
        ["transaction_id"],
    )
    assert captured_counts == [[3, 2, 1, 1, 1, 1]]


def test_upsert_pushes_down_changed_months_to_imported_files(
    spark, store, tmp_path, monkeypatch
):
    written_dfs = []
    import_path = str(tmp_path / "imported")
    create_sales_df(spark, sale(1), sale(2), sale(3, "2023-06-01")).write.parquet(
        import_path
    )
    store.sales.start_from(import_path)
    monkeypatch.setattr(
        store.sales, "replace_partitions", lambda _, df: written_dfs.append(df)
    )
    upsert(
        store.sales, create_sales_df(spark, sale(1, quantity=9.0)), ["transaction_id"]
    )
    [written_df] = written_dfs
    pushdown_pattern = (
        r"PushedFilters: .*EqualTo\(sale_year,2024\).*EqualTo\(sale_month,1\)"
    )
    assert re.search(pushdown_pattern, get_physical_plan(written_df, "formatted"))
    assert sorted(row.transaction_id for row in written_df.collect()) == [1, 2]


def test_small_load_prefilters_stored_ids_before_shuffle(spark):
    stored, incoming = (spark.range(n).toDF("transaction_id") for n in (10**9, 1_000))
    plan = get_physical_plan(
        incoming.join(
            prefilter_stored_ids(stored, incoming), "transaction_id", "left_anti"
        )
    )
    prefilter_pattern = (
        r"Exchange hashpartitioning.*\n.*Project.*\n.*BroadcastHashJoin.*LeftSemi"
    )
    assert re.search(prefilter_pattern, plan)


def test_top_customers_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(analytics.top_customers_per_category(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)


@pytest.mark.parametrize(
    "audit", [feed_audit.rejected_rows, feed_audit.duplicate_groups]
)
@pytest.mark.usefixtures("as_if_large")
def test_audit_shuffles_only_records_with_duplicate_ids(spark, monkeypatch, audit):
    input_counts = []

    def spy_lookup_join(df, *args, **kwargs):
        input_counts.append(df.count())
        return joins.lookup_join(df, *args, **kwargs)

    monkeypatch.setattr(feed_audit, "lookup_join", spy_lookup_join)
    raw = create_feed_df(
        spark, *[record(transaction_id=str(n % 100)) for n in range(103)]
    )
    assert audit(raw).count() == 3
    assert input_counts == [6]


def test_field_profiling_partition_count_scales_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_TASK", 90)
    for size in (100, 200):
        raw = create_feed_df(
            spark, *[record(transaction_id=str(n or 1)) for n in range(size)]
        )
        defects = feed_audit.profile_field_defects(raw)
        assert re.search(
            rf"text#\d+, {size // 10}\), REPARTITION_BY_NUM", get_physical_plan(defects)
        )
        counts = defects.select("valid_rows", "distinct_texts").collect()
        assert sorted(counts) == [(size, 1)] * 8 + [(size, size - 1)]
