"""Dashboard filter and panel queries for each slice (a saved filter combination)."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import slices
from tillbook.operators.panels import SalesPanels, view_sales
from tillbook.plans.dashboard import refresh_dashboard
from tillbook.queries import RUN_TIME
from tillbook.schemas import SALES
from tillbook.sources.datasets import read_table, create_working_copy

# The column to sum for each published panel's control total.
CONTROL_COLUMNS = {
    "slice_kpis": "unique_customers",
    "daily_revenue_ma7": "moving_average",
    "monthly_revenue": "revenue",
    "revenue_shares": "revenue",
    "revenue_by_age_group": "revenue",
    "units_by_month_category": "units",
    "revenue_by_category_gender": "revenue",
    "order_value_histogram": "transactions",
    "age_histogram": "transactions",
}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return a row count and control total per slice and panel."""
    store = create_working_copy(spark, data_dir, "stored_sales", "quality_log")
    slices_df = read_table(spark, data_dir, "dashboard_slices")
    refresh_dashboard(store, slices_df, RUN_TIME)

    panel_tables = store.dashboard.read()
    zero_totals_df = slices_df.selectExpr(
        "slice_id",
        f"explode(array{tuple(CONTROL_COLUMNS)}) AS panel",
        "0 AS rows",
        "0D AS figure",
    )
    control_dfs = [
        panel_tables[panel].selectExpr(
            "slice_id", f"'{panel}'", "1", f"DOUBLE({column})"
        )
        for panel, column in CONTROL_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, control_dfs, zero_totals_df)
        .groupBy("slice_id", "panel")
        .agg(F.expr("sum(rows) AS row_count"), F.expr("sum(figure) AS control_total"))
    )


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine panels for an ad hoc filter: female customers in months 10 to 12."""
    return view_sales(
        read_table(spark, data_dir, "stored_sales"), gender="Female", months=(10, 12)
    )


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales matching each saved filter, for drill-down and export."""
    saved_slices = slices.Slices(read_table(spark, data_dir, "dashboard_slices"))
    return saved_slices.tag(read_table(spark, data_dir, "stored_sales")).select(
        "slice_id", *SALES.names
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered options for the category and gender filters."""
    return slices.filter_options(read_table(spark, data_dir, "stored_sales"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of the three filters."""
    return slices.aggregate_all_filter_combinations(
        read_table(spark, data_dir, "stored_sales")
    )


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, sale and customer counts, mean order value and top category per slice."""
    return _load_panels(spark, data_dir).headline_figures()


def daily_revenue_ma7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's daily revenue and its moving average over seven days with sales."""
    return _load_panels(spark, data_dir).daily_revenue()


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each slice's revenue by year and month for the heatmap."""
    return _load_panels(spark, data_dir).monthly_revenue()


def revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's revenue and percentage share by category and by gender."""
    return _load_panels(spark, data_dir).revenue_shares()


def revenue_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slice's revenue and percentage share by age band."""
    return _load_panels(spark, data_dir).revenue_by_age_group()


def units_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each slice's units sold by month of year and category."""
    return _load_panels(spark, data_dir).units_by_month_category()


def revenue_by_category_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each slice's revenue by category and gender."""
    return _load_panels(spark, data_dir).revenue_by_category_gender()


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of order value per slice and category."""
    return _load_panels(spark, data_dir).order_value_histogram()


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 25-bin histogram of sales by customer age per slice and gender."""
    return _load_panels(spark, data_dir).age_histogram()


def _load_panels(spark: SparkSession, data_dir: str) -> SalesPanels:
    return SalesPanels(
        read_table(spark, data_dir, "stored_sales"),
        read_table(spark, data_dir, "dashboard_slices"),
    )
