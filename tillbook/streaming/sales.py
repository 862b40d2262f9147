"""Stateful aggregations over a stream of stored sales, which may arrive out of order.

Spark keeps the aggregates in its state store and partially aggregates before the shuffle, so a
skewed category or customer key produces one row per task. Only updated aggregates are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillbook.operators.loading import upsert
from tillbook.schemas import table_schema
from tillbook.sources.store import Store
from tillbook.sources.tables import Table
from tillbook.streaming.batches import start_foreach_batch


def get_weekly_revenue_table(store: Store) -> Table:
    """Return the table of sales per category and seven-day window, partitioned by start year."""
    schema = table_schema(
        window_start=DateType(),
        window_end=DateType(),
        product_category=StringType(),
        transactions=LongType(),
        units=DoubleType(),
        revenue=DoubleType(),
        start_year=IntegerType(),
    )
    return Table(store.spark, f"{store.root}/weekly_revenue", schema, ["start_year"])


def customer_profiles(store: Store) -> DataFrame:
    """Return the latest profile for each customer, including its version (``write_no``)."""
    versions_df = _get_profile_versions_table(store).read()
    latest_profile = F.max_by(F.struct(*versions_df.columns[1:]), "write_no").alias(
        "latest"
    )
    return (
        versions_df.groupBy("customer_id")
        .agg(latest_profile)
        .select("customer_id", "latest.*")
    )


def _get_profile_versions_table(store: Store) -> Table:
    schema = table_schema(
        customer_id=StringType(),
        first_sale_ts=TimestampNTZType(),
        last_sale_ts=TimestampNTZType(),
        transactions=LongType(),
        revenue=DoubleType(),
        category_count=IntegerType(),
        last_category=StringType(),
        write_no=LongType(),
    )
    return Table(
        store.spark, f"{store.root}/customer_profiles", schema, sort_by=["customer_id"]
    )


def start_weekly_revenue(
    sales: DataFrame, store: Store, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into the table from :func:`get_weekly_revenue_table`.

    A new seven-day sliding window starts at 00:00 every day.
    """
    table = get_weekly_revenue_table(store)
    weekly_revenue_df = (
        sales.groupBy(F.window("sale_ts", "7 days", "1 day"), "product_category")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(total_amount) AS revenue"),
        )
        .selectExpr(
            "to_date(window.start) AS window_start",
            "to_date(window.end) AS window_end",
            "year(window.start) AS start_year",
            "* EXCEPT (window)",
        )
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        upsert(table, updates_df, ["window_start", "product_category"])

    return start_foreach_batch(weekly_revenue_df, process_batch, progress, interval)


def start_customer_profiles(
    sales: DataFrame, store: Store, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the profiles read by :func:`customer_profiles`.

    Each micro-batch appends only the profiles it changed. Whenever the row count doubles, the table
    is compacted to remove outdated versions, so compaction cost also scales with the changes.
    """
    table = _get_profile_versions_table(store)
    latest_sale_expr = "max(struct(sale_ts, transaction_id, product_category))"
    profiles_df = sales.groupBy("customer_id").agg(
        F.expr("min(sale_ts) AS first_sale_ts"),
        F.expr("max(sale_ts) AS last_sale_ts"),
        F.expr("count(*) AS transactions"),
        F.expr("sum(total_amount) AS revenue"),
        F.expr("size(collect_set(product_category)) AS category_count"),
        F.expr(f"{latest_sale_expr}.product_category AS last_category"),
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        previous_manifest = table.manifest()
        existing_count = previous_manifest.notes.get(
            "held", 0
        ) + previous_manifest.notes.get("written", 0)
        compacted_count = previous_manifest.notes.get("folded") or existing_count
        versions_df = updates_df.withColumn(
            "write_no", F.lit(previous_manifest.version + 1)
        )
        table.append(
            versions_df,
            held=existing_count,
            folded=compacted_count,
            written=F.count("*"),
        )
        if (
            0
            < 2 * compacted_count
            <= existing_count + table.manifest().notes["written"]
        ):
            table.replace(
                customer_profiles(store), held=0, folded=0, written=F.count("*")
            )

    return start_foreach_batch(profiles_df, process_batch, progress, interval)
