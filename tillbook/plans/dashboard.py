"""Publish the dashboard tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.cluster.scratch import scratch_scope
from tillbook.operators.panels import SalesPanels
from tillbook.operators.run_audit import (
    get_issue_breakdown,
    get_latest_run,
    run_history,
)
from tillbook.operators.slices import filter_options
from tillbook.sources.store import Store


def refresh_dashboard(store: Store, settings: DataFrame, now: datetime) -> None:
    """Overwrite the dashboard with panels for ``settings``, built from one snapshot of the store."""
    audit_log = store.quality_log.read()
    with scratch_scope(store.spark):
        panels = SalesPanels(store.sales.read(), settings, share_cells=True)
        store.dashboard.replace(
            {
                **panels.by_name(),
                "filter_options": lambda: filter_options(panels.shared_cells),
                "latest_run": lambda: get_latest_run(audit_log, now),
                "issue_breakdown": lambda: get_issue_breakdown(audit_log),
                "run_history": lambda: run_history(audit_log),
            }
        )
