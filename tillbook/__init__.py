"""Cleaning, loading, auditing and analysing retail sales with Spark."""

from tillbook.operators.cleaning import clean_raw_first, clean_with_report
from tillbook.operators.panels import view_sales
from tillbook.plans.load import NothingToLoadError, load_csv, run_load
from tillbook.plans.maintenance import compact_store, revalidate_sales, run_corrections
from tillbook.plans.star_schema import publish_star_schema
from tillbook.rules import AgeBand, CleaningRules, Limits
from tillbook.session import get_session
from tillbook.sources.store import Store

__all__ = [
    "AgeBand",
    "CleaningRules",
    "Limits",
    "NothingToLoadError",
    "Store",
    "clean_raw_first",
    "clean_with_report",
    "compact_store",
    "get_session",
    "load_csv",
    "publish_star_schema",
    "revalidate_sales",
    "run_corrections",
    "run_load",
    "view_sales",
]
