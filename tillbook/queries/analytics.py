"""Exact customer and category analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import categories, customers
from tillbook.operators.cleaning import filter_valid_records
from tillbook.sources.datasets import read_feed, read_table


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, units and revenue by age band and gender, with subtotals."""
    return customers.aggregate_demographics(read_table(spark, data_dir, "stored_sales"))


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend per category and year, with their revenue share."""
    return customers.get_top_customers(read_table(spark, data_dir, "stored_sales"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "stored_sales"))


def customer_purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's sales in order, to distinguish first from repeat purchases."""
    return customers.compute_purchase_sequence(
        read_table(spark, data_dir, "stored_sales")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase-month cohort."""
    return customers.cohort_retention(read_table(spark, data_dir, "stored_sales"))


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by corrections, such as IDs in the same household."""
    return customers.find_linked_customers(
        filter_valid_records(read_feed(spark, data_dir))
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly category revenue with MoM and YoY growth, running total and rank."""
    return categories.compute_monthly_growth(
        read_table(spark, data_dir, "stored_sales")
    )


def category_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category, with 7-day and 28-day moving averages."""
    return categories.compute_daily_trend(read_table(spark, data_dir, "stored_sales"))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and upper percentiles of order value per category."""
    return categories.order_value_percentiles(
        read_table(spark, data_dir, "stored_sales")
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that are bought by the same customers, for cross-selling."""
    return categories.compute_category_affinity(
        read_table(spark, data_dir, "stored_sales")
    )
