"""Queries that replay tables through the streaming jobs in batches, restarting after each one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.summary import SUMMARY_KEY
from tillbook.queries import RUN_TIME
from tillbook.sources.datasets import read_table, create_working_copy
from tillbook.sources.store import Store
from tillbook.streaming import feed, replay, sales


def stream_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV files as they arrive and return each file's status and drop counters."""
    store = create_working_copy(spark, data_dir)
    lines_df = read_table(spark, data_dir, "csv_lines")
    arrival_batch = replay.assign_arrivals_by_hash(lines_df, "file_name")
    replay.replay_files(lines_df, arrival_batch, store, feed.start_file_audit)
    return feed.file_audit(store).read()


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the sales table and return the inserted rows."""
    store = create_working_copy(spark, data_dir, "stored_sales")
    version_before = store.sales.manifest().version
    _replay_feed(store, data_dir, feed.start_load)
    return store.sales.added_since(version_before)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain drop counters per delivery, detecting duplicates of any earlier record."""
    store = create_working_copy(spark, data_dir)
    _replay_feed(store, data_dir, feed.start_delivery_counters)
    return feed.delivery_counters(store).read()


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the BI summary as raw feed records arrive."""
    store = create_working_copy(spark, data_dir)
    _replay_feed(
        store, data_dir, partial(feed.start_load_with_summary, clock=lambda: RUN_TIME)
    )
    return store.summary.read().select(*SUMMARY_KEY, "metric_value")


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming revenue per category over seven-day windows that slide by one day."""
    store = create_working_copy(spark, data_dir)
    _replay_sales(store, data_dir, sales.start_weekly_revenue)
    return sales.get_weekly_revenue_table(store).read().drop("start_year")


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile per customer as sales arrive."""
    store = create_working_copy(spark, data_dir)
    _replay_sales(store, data_dir, sales.start_customer_profiles)
    return sales.customer_profiles(store).drop("write_no")


def _replay_feed(store: Store, data_dir: str, job: replay.StreamingJob) -> None:
    raw_df = read_table(store.spark, data_dir, "raw_sales")
    replay.replay_rows(
        raw_df, replay.assign_arrivals_by_range(raw_df, "src_seq"), store, job
    )


def _replay_sales(store: Store, data_dir: str, job: replay.StreamingJob) -> None:
    stored_df = read_table(store.spark, data_dir, "stored_sales")
    replay.replay_rows(
        stored_df,
        replay.assign_arrivals_by_hash(stored_df, "transaction_id"),
        store,
        job,
    )
