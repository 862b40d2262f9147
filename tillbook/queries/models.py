"""Queries that fit models to the sales table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    category_repair,
    effects,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
    switching,
    unusual_sales,
)
from tillbook.sources.datasets import read_feed, read_table


def seasonal_expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily category revenue with a baseline fitted on month, weekday and year."""
    return effects.seasonal_expectation(read_table(spark, data_dir, "stored_sales"))


def order_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare typical order values with values fitted on category, gender and age band."""
    return effects.order_value_effects(read_table(spark, data_dir, "stored_sales"))


def category_switching_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution of category transitions between purchases."""
    return switching.compute_stationary_shares(
        read_table(spark, data_dir, "stored_sales")
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily category revenue forecast on the last four weeks."""
    return forecast.backtest(read_table(spark, data_dir, "stored_sales"))


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily category revenue for the four weeks after the last sale."""
    return forecast.forecast_revenue(read_table(spark, data_dir, "stored_sales"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each customer's 90-day repeat purchase probability on the last 90 days."""
    return repeat_purchase.backtest(read_table(spark, data_dir, "stored_sales"))


def repeat_purchase_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's purchase probability for the 90 days after the last sale."""
    return repeat_purchase.predict_repeat_purchases(
        read_table(spark, data_dir, "stored_sales")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.segment_customers(read_table(spark, data_dir, "stored_sales"))


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each feed row so that missing categories can be imputed."""
    return category_repair.suggest_categories(
        read_table(spark, data_dir, "stored_sales"), read_feed(spark, data_dir)
    )


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unpurchased categories per customer, backtested on the last 180 days."""
    return recommendations.backtest(read_table(spark, data_dir, "stored_sales"))


def unusual_sales_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each sale from its price, quantity, time and spend."""
    return unusual_sales.score_sales_anomalies(
        read_table(spark, data_dir, "stored_sales")
    )
