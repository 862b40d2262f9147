"""The long-format summary table for BI tools and the three standard queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.literals import timestamp_literal
from tillbook.functions.money import exact_sum

DAILY_REVENUE = "daily_total_revenue"
CATEGORY_UNITS = "top_selling_category_quantity"
GENDER_REVENUE = "revenue_by_gender"
CATEGORY_REVENUE = "revenue_by_category"

SUMMARY_KEY = ("summary_date", "metric", "dimension")
_VALUE_COLUMNS = ("metric_value", "transactions", "exact_value")

# The standard queries read the summary, so their cost is independent of the sales table's size.
TOP_CATEGORIES_SQL = """
    SELECT row_number() OVER (ORDER BY units DESC, product_category) AS row_no,
           product_category,
           CAST(units AS DOUBLE) AS total_quantity
    FROM (SELECT * FROM {units} ORDER BY units DESC, product_category LIMIT {count})
"""

GENDERS_BY_REVENUE_SQL = """
    SELECT row_number() OVER (ORDER BY revenue DESC, gender) AS row_no,
           gender,
           CAST(revenue AS DOUBLE) AS total_revenue
    FROM (SELECT dimension AS gender, round(exact_value, 2) AS revenue FROM {by_gender})
"""

LATEST_DAYS_SQL = """
    SELECT row_number() OVER (ORDER BY summary_date DESC) AS row_no,
           summary_date,
           CAST(round(exact_value, 2) AS DOUBLE) AS daily_revenue
    FROM (SELECT * FROM {daily} ORDER BY summary_date DESC LIMIT {count})
"""


def summarise(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate revenue by day, gender and category, and units by category, in a single scan.

    ``summary_date`` is the sale date for the daily metric and the run date for the others.
    """
    return _merge_partial_aggregates(
        _compute_partial_aggregates(sales), run_time, _VALUE_COLUMNS
    )


def merge_into_summary(
    summary: DataFrame, new_sales: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge ``new_sales`` into ``summary``, adding ``old_value`` and ``added_value`` columns."""
    existing = summary.selectExpr("*", "metric_value AS old_value")
    added = _compute_partial_aggregates(new_sales).selectExpr(
        "*", "metric_value AS added_value"
    )
    combined = existing.unionByName(added, allowMissingColumns=True)
    return _merge_partial_aggregates(
        combined, run_time, (*_VALUE_COLUMNS, "old_value", "added_value")
    )


def _compute_partial_aggregates(sales: DataFrame) -> DataFrame:
    """Pre-aggregate the four metrics by day, category and gender."""
    partials = sales.groupBy(
        F.expr("to_date(sale_ts) AS sale_day"), "product_category", "gender"
    ).agg(
        F.expr("count(*) AS transactions"),
        F.expr("DOUBLE(sum(total_amount)) AS revenue"),
        F.expr("DOUBLE(sum(quantity)) AS units"),
        exact_sum("total_amount").alias("exact_revenue"),
        exact_sum("quantity").alias("exact_units"),
    )
    return partials.selectExpr(
        "sale_day AS summary_date",
        "transactions",
        f"""stack(4,
            '{DAILY_REVENUE}', 'all', revenue, exact_revenue,
            '{CATEGORY_UNITS}', product_category, units, exact_units,
            '{GENDER_REVENUE}', gender, revenue, exact_revenue,
            '{CATEGORY_REVENUE}', product_category, revenue, exact_revenue
        ) AS (metric, dimension, metric_value, exact_value)""",
    )


def _merge_partial_aggregates(
    partials: DataFrame, run_time: datetime, value_columns: Sequence[str]
) -> DataFrame:
    date_expr = (
        f"IF(metric = '{DAILY_REVENUE}', summary_date, DATE '{run_time.date()}')"
    )
    return partials.groupBy(
        F.expr(f"{date_expr} AS summary_date"), "metric", "dimension"
    ).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in value_columns],
        timestamp_literal(run_time).alias("run_timestamp"),
    )


def select_metric(summary: DataFrame, metric: str) -> DataFrame:
    """Filter the summary to a single metric."""
    return summary.where(F.col("metric") == metric)


def top_categories(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top categories by units sold, breaking ties by ascending category name."""
    units = sales.groupBy("product_category").agg(exact_sum("quantity").alias("units"))
    return sales.sparkSession.sql(TOP_CATEGORIES_SQL, units=units, count=limit)


def run_standard_queries(summary: DataFrame, limit: int = 5) -> dict[str, DataFrame]:
    """Query the top categories by units, revenue by gender and the latest daily revenue.

    Each result has a row number, a label and an amount. Revenue is rounded to cents.
    """
    sql = summary.sparkSession.sql
    units = select_metric(summary, CATEGORY_UNITS).selectExpr(
        "dimension AS product_category", "exact_value AS units"
    )
    by_gender = select_metric(summary, GENDER_REVENUE)
    daily = select_metric(summary, DAILY_REVENUE)
    return {
        "top_categories": sql(TOP_CATEGORIES_SQL, units=units, count=limit),
        "revenue_by_gender": sql(GENDERS_BY_REVENUE_SQL, by_gender=by_gender),
        "latest_daily": sql(LATEST_DAYS_SQL, daily=daily, count=limit),
    }
