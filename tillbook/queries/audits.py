"""Audit queries for the feed, the sales table and previous runs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cluster.scratch import scratch_scope
from tillbook.operators import drift, feed_audit, load_audit, run_audit, sales_audit
from tillbook.operators.cleaning import clean_with_report
from tillbook.queries import RUN_TIME
from tillbook.sources.datasets import read_feed, read_table, create_working_copy


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and return them with their drop reasons."""
    store = create_working_copy(spark, data_dir)
    with scratch_scope(spark):
        store.quarantine.replace(feed_audit.rejected_rows(read_feed(spark, data_dir)))
    return store.quarantine.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile load outcomes for all records, including clean ones that are not stored."""
    store = create_working_copy(spark, data_dir, "stored_sales", "load_checkpoint")
    raw_df = read_feed(spark, data_dir)
    return load_audit.reconcile_load(
        raw_df, store.sales.read(), store.high_water_mark()
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records and count their occurrences and spelling variants."""
    return feed_audit.duplicate_groups(read_table(spark, data_dir, "raw_sales"))


def field_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range values per delivery and field."""
    return feed_audit.profile_field_defects(read_table(spark, data_dir, "raw_sales"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gender and category spelling in the feed with its normalised label."""
    return feed_audit.find_label_variants(read_table(spark, data_dir, "raw_sales"))


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by age band before validation, including unknown and between-band ages."""
    return feed_audit.count_by_age_band(read_table(spark, data_dir, "raw_sales"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's label, quantity and price drift against the stored sales."""
    clean_df = clean_with_report(read_feed(spark, data_dir)).rows
    return drift.delivery_drift(clean_df, read_table(spark, data_dir, "stored_sales"))


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean sales whose reported total differs from quantity times price."""
    return feed_audit.find_total_mismatches(read_feed(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the corrections that a load discards and the changes each would have made."""
    return load_audit.ignored_corrections(
        read_table(spark, data_dir, "raw_sales"),
        read_table(spark, data_dir, "stored_sales"),
    )


def late_sales_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid late-arriving sales that the high-water mark excludes from loading."""
    store = create_working_copy(spark, data_dir, "stored_sales", "load_checkpoint")
    clean_df = clean_with_report(read_feed(spark, data_dir)).rows
    return load_audit.late_sales_lost(
        clean_df, store.sales.read(), store.high_water_mark()
    )


def repairable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped sales that can be recovered from any two of quantity, price and total."""
    stored_df = read_table(spark, data_dir, "stored_sales")
    return load_audit.repairable_sales(read_feed(spark, data_dir), stored_df)


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transaction IDs that are missing from the sales table."""
    return sales_audit.find_id_gaps(read_table(spark, data_dir, "stored_sales"))


def double_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales recorded under different transaction IDs."""
    return sales_audit.find_duplicate_sales(read_table(spark, data_dir, "stored_sales"))


def price_limits_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price range per category to catch data entry errors that pass validation."""
    return sales_audit.estimate_price_limits(
        read_table(spark, data_dir, "stored_sales")
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged runs with their sequence numbers and input and clean row counts."""
    return run_audit.run_history(read_table(spark, data_dir, "quality_log")).select(
        "run_no", "run_id", "total_rows_input", "rows_output_clean", "run_status"
    )


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total run count and the latest run's counters and timestamp."""
    return run_audit.get_latest_run(
        read_table(spark, data_dir, "quality_log"), RUN_TIME
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last four runs with their counters and status."""
    return run_audit.get_recent_runs(read_table(spark, data_dir, "quality_log"))


def quality_issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's dropped row counts by reason."""
    return run_audit.get_issue_breakdown(read_table(spark, data_dir, "quality_log"))


def drop_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's drop rate and flag spikes relative to the preceding runs."""
    return run_audit.compute_drop_rate_drift(read_table(spark, data_dir, "quality_log"))


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily revenue values that changed after they were published."""
    return run_audit.find_restatements(read_table(spark, data_dir, "summary_history"))


def summary_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored summary's totals reconcile across day, gender and category."""
    return run_audit.reconcile_history(read_table(spark, data_dir, "summary_history"))
