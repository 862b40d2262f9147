"""Queries that load the feed into a working copy of the store."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillbook.cluster.scratch import scratch_scope
from tillbook.operators.batches import prepare_batch
from tillbook.operators.cleaning import clean_with_report
from tillbook.operators.loading import (
    apply_corrections,
    insert_from_feed,
    insert_unseen,
)
from tillbook.operators.summary import SUMMARY_KEY, summarise
from tillbook.plans.load import load_csv, load_each_delivery, run_load
from tillbook.plans.maintenance import revalidate_sales, run_corrections
from tillbook.plans.report import compute_control_totals
from tillbook.plans.run_log import audit_feed, get_next_run_id
from tillbook.plans.summaries import (
    append_history,
    merge_new_sales_into_summary,
    rebuild_summary,
)
from tillbook.queries import RUN_TIME
from tillbook.queries.cleaning import CUSTOM_RULES
from tillbook.schemas import COUNTERS, QUALITY_LOG, SUMMARY
from tillbook.sources.csv_lines import scan_parts
from tillbook.sources.datasets import read_feed, restore_csv_files, create_working_copy
from tillbook.sources.store import Store

_ALL_STORE_TABLES = (
    "stored_sales",
    "load_checkpoint",
    "quality_log",
    "summary_history",
)


class _SimulatedFailureError(Exception):
    """Raised to abort a run deliberately and test restart recovery."""


def first_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from CSV into an empty store and return the sales table."""
    store = create_working_copy(spark, data_dir)
    with scratch_scope(spark):
        csv_dir = restore_csv_files(spark, data_dir)
        load_csv(csv_dir, store, RUN_TIME, scan=scan_parts, with_report=False)
    return store.sales.read()


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end incremental load and return the published summary."""
    store = create_working_copy(spark, data_dir, *_ALL_STORE_TABLES)
    run_load(read_feed(spark, data_dir), store, RUN_TIME)
    return store.summary.read().select(*SUMMARY.names)


def bi_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a CSV load that overwrites both BI export files and return their metrics."""
    store = create_working_copy(spark, data_dir, *_ALL_STORE_TABLES)
    rebuild_summary(store, RUN_TIME)
    store.export_summary()
    store.export_quality_log()
    with scratch_scope(spark):
        load_csv(restore_csv_files(spark, data_dir), store, RUN_TIME, scan=scan_parts)

    metrics_df = store.summary_export.read().selectExpr(
        "'summary' AS export_name",
        "STRING(summary_date) AS entry",
        "metric",
        "dimension",
        "value AS metric_value",
        "run_timestamp",
    )
    runs_df = store.quality_log_export.read()
    counters_df = runs_df.unpivot(
        ["run_id", "run_timestamp"], list(COUNTERS), "counter", "rows"
    )
    return metrics_df.union(
        counters_df.selectExpr(
            "'quality_log'",
            "STRING(run_id)",
            "counter",
            "'all'",
            "DOUBLE(rows)",
            "run_timestamp",
        )
    )


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries sequentially into the same store and return each run's audit row."""
    store = create_working_copy(spark, data_dir, "stored_sales", "load_checkpoint")
    load_each_delivery(read_feed(spark, data_dir), store)
    load_cols = (
        "batch_rows",
        "rows_inserted",
        "high_water_mark",
        "stored_rows",
        "stored_revenue",
    )
    return store.quality_log.read().select("run_timestamp", *COUNTERS, *load_cols)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort a run before it writes its audit row, restart it and return the control totals."""

    def fail_after_history(step: str) -> None:
        if step == "history":
            raise _SimulatedFailureError("stopped on purpose before the audit row")

    raw_df = read_feed(spark, data_dir)
    interrupted_store = create_working_copy(spark, data_dir, *_ALL_STORE_TABLES)
    with suppress(_SimulatedFailureError):
        run_load(raw_df, interrupted_store, RUN_TIME, on_written=fail_after_history)
    restarted_store = Store(spark, interrupted_store.root)
    run_load(raw_df, restarted_store, RUN_TIME)
    return compute_control_totals(restarted_store)


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that ignores the checkpoint and summarise the inserted sales by month."""
    store = create_working_copy(spark, data_dir, "stored_sales")
    version_before = store.sales.manifest().version
    existing_df = store.sales.read()
    raw_df = read_feed(spark, data_dir)
    run_load(raw_df, store, RUN_TIME, backfill=True, with_report=False)
    return spark.sql(
        """
        SELECT sale_year, sale_month,
               count_if(NOT added) AS rows_before,
               count_if(added) AS rows_inserted,
               sum(IF(added, total_amount, 0)) AS revenue_inserted,
               sum(total_amount) AS revenue_after
        FROM (SELECT *, false AS added FROM {earlier} UNION ALL SELECT *, true FROM {added})
        GROUP BY sale_year, sale_month
        """,
        earlier=existing_df,
        added=store.sales.added_since(version_before),
    )


def insert_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert sales with new IDs dated after the checkpoint and return the sales table."""
    store = create_working_copy(spark, data_dir, "stored_sales", "load_checkpoint")
    insert_from_feed(store.sales, read_feed(spark, data_dir), store.high_water_mark())
    return store.sales.read()


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction for each sale and return the sales table with change types."""
    store = create_working_copy(spark, data_dir, "stored_sales")
    clean_df = clean_with_report(read_feed(spark, data_dir)).rows
    changes_df = apply_corrections(store.sales, clean_df)
    merged_df = store.sales.read().join(changes_df, "transaction_id", "left")
    return merged_df.fillna({"change_type": "unchanged"})


def corrections_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's corrections to the sales table and return the exported summary."""
    store = create_working_copy(spark, data_dir, "stored_sales")
    run_corrections(read_feed(spark, data_dir), store, RUN_TIME)
    return store.exported_summary()


def revalidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stricter limits and new age bands, then return retained and quarantined sales."""
    store = create_working_copy(spark, data_dir, "stored_sales")
    revalidate_sales(store, CUSTOM_RULES, RUN_TIME)
    retained_df = store.sales.read().selectExpr(
        "*", "'store' AS kept_in", "'' AS failed_fields"
    )
    quarantined_df = store.quarantined_sales.read().selectExpr(
        "*", "'quarantine' AS kept_in"
    )
    return retained_df.unionByName(quarantined_df)


def summary_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a batch, append the batch and full-table summaries, and return the history."""
    store = create_working_copy(spark, data_dir, *_ALL_STORE_TABLES)
    batch = prepare_batch(read_feed(spark, data_dir), store.high_water_mark())
    if batch.size:
        insert_unseen(store.sales, batch.rows)
        rebuild_summary(store, RUN_TIME)
        append_history(
            store, get_next_run_id(store.last_run()), summarise(batch.rows, RUN_TIME)
        )
    return store.history.read()


def summary_delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge new sales into the summary and return the old and new metric values."""
    store = create_working_copy(spark, data_dir, "stored_sales", "load_checkpoint")
    rebuild_summary(store, RUN_TIME)
    insert_from_feed(store.sales, read_feed(spark, data_dir), store.high_water_mark())
    merged_df = merge_new_sales_into_summary(store, RUN_TIME)
    return merged_df.select(*SUMMARY_KEY, "old_value", "added_value", "metric_value")


def quality_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the feed's drop counters as a new run and return the audit log."""
    store = create_working_copy(spark, data_dir, "quality_log")
    audit_feed(read_feed(spark, data_dir), store, RUN_TIME)
    return store.quality_log.read().select(*QUALITY_LOG.names)
