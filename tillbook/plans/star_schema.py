"""Publish a star schema for BI tools: sales facts with date, category and customer dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.scratch import scratch_scope, stage
from tillbook.functions.labels import month_name
from tillbook.operators.customers import build_customer_versions
from tillbook.session import run_concurrently
from tillbook.sources.store import Store

CUSTOMER_KEY = ["customer_id", "version_no"]
# The fact table's foreign key columns for each dimension.
_FOREIGN_KEYS = {
    "calendar": ["sale_day"],
    "categories": ["product_category"],
    "customers": CUSTOMER_KEY,
}
_MEASURES = ["quantity", "price_per_unit", "total_amount"]


def publish_star_schema(store: Store) -> None:
    """Overwrite the entire star schema from a single snapshot of the sales table.

    The customer dimension tracks gender and age band history (SCD Type 2). Raises ``ValueError``
    and publishes nothing unless every sale references exactly one row in each dimension.
    """
    with scratch_scope(store.spark):
        sales, customers = build_customer_versions(
            store.sales.read(), "product_category", *_MEASURES
        )
        facts = sales.withColumn("sale_day", F.to_date("sale_ts")).select(
            "transaction_id",
            "sale_ts",
            "sale_day",
            "product_category",
            *CUSTOMER_KEY,
            *_MEASURES,
        )
        dimensions = {
            "calendar": _build_date_dimension(facts),
            "categories": facts.groupBy("product_category").agg(
                F.expr("min(sale_day) AS first_sold_on"),
                F.expr("max(sale_day) AS last_sold_on"),
            ),
            "customers": customers,
        }
        checks = [
            partial(_validate_dimension, name, rows, facts)
            for name, rows in dimensions.items()
        ]
        store.star_schema.replace(
            {"sales": facts, **dict(run_concurrently(store.spark, *checks))}
        )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the first sale to the last."""
    days = facts.selectExpr(
        "explode(sequence(min(sale_day), max(sale_day))) AS sale_day"
    )
    return days.select(
        "sale_day",
        F.year("sale_day").alias("year"),
        F.quarter("sale_day").alias("quarter"),
        F.month("sale_day").alias("month"),
        month_name(F.month("sale_day")).alias("month_name"),
        F.dayname("sale_day").alias("weekday"),
    )


def _validate_dimension(
    name: str, rows: DataFrame, facts: DataFrame
) -> tuple[str, DataFrame]:
    """Check key uniqueness and referential integrity; return the name and the staged dimension."""
    key_columns = _FOREIGN_KEYS[name]
    rows = stage(rows)
    all_keys = facts.selectExpr(*key_columns, "0 AS found").union(
        rows.selectExpr(*key_columns, "1")
    )
    if (
        invalid_key_count := all_keys.groupBy(*key_columns)
        .agg(F.expr("sum(found) AS found"))
        .where("found <> 1")
        .count()
    ):
        raise ValueError(
            f"{invalid_key_count} key(s) do not have exactly one row in {name}"
        )
    return name, rows
