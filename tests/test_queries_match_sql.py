"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from tillbook.cluster import joins
from tillbook.queries.catalog import all_queries
from tillbook.queries.sql import has_sql, render_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# Queries that raise an error on empty input.
QUERIES_REQUIRING_RECORDS = (
    "csv_extract",
    "first_load_from_csv",
    "incremental_run",
    "bi_files_run",
    "restart_after_stop",
    "backfill_run",
)
# Queries that switch execution strategy when a lookup or group exceeds a size threshold.
SIZE_ADAPTIVE_QUERIES = (
    "csv_file_checks",
    "csv_extract",
    "first_load_from_csv",
    "insert_new_sales",
    "upsert_corrections",
    "slice_sales",
    "filter_options",
    "age_histogram",
    "rejected_rows",
    "duplicate_groups",
    "ignored_corrections",
    "transaction_id_gaps",
    "double_booked_sales",
    "customer_rfm_scores",
    "customer_purchase_sequence",
    "order_value_percentiles",
    "category_affinity",
    "bi_star_schema",
    "delivery_drift",
)
# Queries that prefilter a large stored table by a small batch's keys before the shuffle.
PREFILTERING_QUERIES = (
    "insert_new_sales",
    "upsert_corrections",
    "summary_history_append",
    "scheduled_runs",
    "ignored_corrections",
    "late_sales_lost",
    "load_reconciliation",
    "repairable_sales",
    "stream_quality_counters",
)
# End-to-end jobs that together exercise nearly every operator on the generated tables.
END_TO_END_QUERIES = (
    "first_load_from_csv",
    "incremental_run",
    "run_report",
    "dashboard_refresh",
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), render_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_ADAPTIVE_QUERIES)
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_large_data_code_paths(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", PREFILTERING_QUERIES)
def test_matches_sql_with_key_prefiltering(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "worth_narrowing", lambda table, keys: True)
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_generated_tables(spark, data_root, name):
    assert_query_matches_sql(spark, name, f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_RECORDS:
        with pytest.raises(ValueError, match="(?i)no records"):
            QUERIES[name](spark, empty_dir)
    elif has_sql(name):
        assert_query_matches_sql(spark, name, empty_dir)
    elif name == "dashboard_view":
        assert [row.amount for row in QUERIES[name](spark, empty_dir).collect()] == [
            0
        ] * 4
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
