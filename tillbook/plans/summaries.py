"""Maintain a store's summary and summary history tables.

The summary is committed with the version of the sales table it covers. That version identifies the
sales still to be aggregated, which prevents double counting.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.summary import GENDER_REVENUE, merge_into_summary, summarise
from tillbook.schemas import SUMMARY
from tillbook.sources.store import Store


def rebuild_summary(store: Store, run_time: datetime) -> None:
    """Recompute the summary from the full sales table."""
    version = store.sales.manifest().version
    _save_summary(store, summarise(store.sales.read(), run_time), version)


def merge_new_sales_into_summary(store: Store, run_time: datetime) -> DataFrame:
    """Update the summary incrementally, reading only the sales inserted since it was written.

    Falls back to a full recompute, treating all sales as new, if stored sales have since been
    corrected. Returns the merged summary with ``old_value`` and ``added_value`` columns.
    """
    current_version = store.sales.manifest().version
    summarised_version = _get_summarised_sales_version(store)
    if store.sales.only_grew_since(summarised_version):
        base_summary = store.summary.read()
        new_sales = store.sales.added_since(summarised_version)
    else:
        base_summary = store.summary.read().limit(0)
        new_sales = store.sales.read()
    merged = merge_into_summary(base_summary, new_sales, run_time)
    _save_summary(store, merged, current_version)
    return merged


def publish_summary(store: Store, run_time: datetime) -> None:
    """Update the summary if it is stale, then refresh its CSV export."""
    if not summary_is_current(store):
        merge_new_sales_into_summary(store, run_time)
    store.export_summary()


def append_history(store: Store, run_id: int, batch_summary: DataFrame) -> None:
    """Write a run's batch summary and the resulting cumulative summary to the history table.

    Overwrites the ``run_id`` partition, including any output from an incomplete attempt.
    """
    batch_df = batch_summary.selectExpr("'batch' AS summary_scope", *SUMMARY.names)
    cumulative_df = store.summary.read().selectExpr(
        "'cumulative' AS summary_scope", *SUMMARY.names
    )
    history_df = batch_df.union(cumulative_df).withColumn("run_id", F.lit(run_id))
    store.history.replace_partitions([f"run_id={run_id}"], history_df)


def get_stored_totals(store: Store) -> tuple[int, float]:
    """Return the sales table's row count and revenue, from the summary metadata if it is current."""
    metadata = store.summary.manifest().notes
    if summary_is_current(store) and "stored_rows" in metadata:
        row_count = metadata["stored_rows"]
        revenue = metadata["stored_revenue"]
    else:
        row_count, revenue = (
            store.sales.read().selectExpr("count(*)", "sum(total_amount)").first()
        )
    return row_count or 0, revenue or 0.0


def summary_is_current(store: Store) -> bool:
    """Return whether the summary reflects the latest version of the sales table."""
    return _get_summarised_sales_version(store) == store.sales.manifest().version


def _save_summary(store: Store, summary: DataFrame, sales_version: int) -> None:
    is_gender_revenue = (
        F.col("metric") == GENDER_REVENUE
    )  # Counts each sale exactly once.
    store.summary.replace(
        summary,
        sales_version=sales_version,
        stored_rows=F.sum(F.when(is_gender_revenue, F.col("transactions"))),
        stored_revenue=F.sum(F.when(is_gender_revenue, F.col("metric_value"))),
    )


def _get_summarised_sales_version(store: Store) -> int:
    return store.summary.manifest().notes.get("sales_version", 0)
