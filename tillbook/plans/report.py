"""The run report: recent run statistics, standard query results and the full summary."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from tillbook.operators.run_audit import get_latest_run, get_recent_runs
from tillbook.operators.summary import run_standard_queries
from tillbook.plans.summaries import publish_summary
from tillbook.sources.store import Store


def build_report_tables(store: Store, now: datetime) -> dict[str, DataFrame]:
    """Build the report tables by name from the audit log and summary; either may be missing."""
    audit_log = store.quality_log.read()
    return {
        "overview": get_latest_run(audit_log, now),
        "recent_runs": get_recent_runs(audit_log),
        **run_standard_queries(store.summary.read()),
        "summary": store.exported_summary(),
    }


def refresh_report(store: Store, now: datetime) -> None:
    """Bring the summary up to date with the sales table, then overwrite the entire report."""
    publish_summary(store, now)
    write_report(store, now)


def write_report(store: Store, now: datetime) -> None:
    """Overwrite the report. Assumes the caller has just published the summary."""
    store.report.replace(build_report_tables(store, now))


def compute_control_totals(store: Store) -> DataFrame:
    """Compute each table's row count, control total (the sum of one measure) and latest date.

    Two stores that processed the same runs have the same totals, regardless of retries.
    """
    tables = {
        "stored_sales": (store.sales, "total_amount", "sale_ts"),
        "sales_summary": (store.summary, "metric_value", "summary_date"),
        "summary_history": (store.history, "metric_value", "summary_date"),
        "quality_log": (store.quality_log, "rows_output_clean", "run_timestamp"),
        "load_checkpoint": (store.checkpoint, "NULL", "last_processed_date"),
    }
    totals = [
        table.read().selectExpr(
            f"'{name}' AS store_name",
            "count(*) AS row_count",
            f"sum(DOUBLE({measure})) AS control_total",
            f"to_date(max({time_column})) AS latest_day",
        )
        for name, (table, measure, time_column) in tables.items()
    ]
    return reduce(DataFrame.union, totals)
