"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cluster.scratch import new_scratch_path
from tillbook.operators import sketches
from tillbook.operators.sampling import stratified_sample
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import Table


def approx_slice_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per slice from a stored table of compact sketches."""
    table = Table(
        spark, new_scratch_path(spark, "sketches"), sketches.CUSTOMER_SKETCHES
    )
    table.replace(
        sketches.build_customer_sketches(read_table(spark, data_dir, "stored_sales"))
    )
    return sketches.estimate_slice_customers(
        table.read(), read_table(spark, data_dir, "dashboard_slices")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and cumulative distinct customer counts for each day."""
    return sketches.estimate_active_customers(
        read_table(spark, data_dir, "stored_sales")
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per slice, with a rank error of at most 0.1%."""
    return sketches.estimate_slice_percentiles(
        read_table(spark, data_dir, "stored_sales"),
        read_table(spark, data_dir, "dashboard_slices"),
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequent customer IDs to detect shared and placeholder accounts."""
    return sketches.estimate_frequent_customers(
        read_table(spark, data_dir, "stored_sales")
    )


def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 1% sample covering every category-gender stratum, for desktop BI tools."""
    strata = ["product_category", "gender"]
    sales_df = read_table(spark, data_dir, "stored_sales")
    return stratified_sample(
        sales_df.select("transaction_id", "sale_ts", *strata, "total_amount"),
        strata,
        "transaction_id",
    )
