"""Data quality checks for sales table issues that cleaning and key uniqueness cannot catch."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, fits_broadcast, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_metrics


def find_id_gaps(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing transaction ids between consecutive stored ids."""
    ids = OrderedGroups(
        sales.select("transaction_id", "sale_ts"), [], ["transaction_id"]
    )
    return (
        ids.calculate(
            before_id=ids.previous("transaction_id"), before_ts=ids.previous("sale_ts")
        )
        .where("before_id + 1 < transaction_id")
        .selectExpr(
            "before_id + 1 AS gap_start",
            "transaction_id - 1 AS gap_end",
            "try_subtract(transaction_id - 1, before_id) AS missing_ids",
            "before_ts",
            "sale_ts AS after_ts",
        )
    )


def find_duplicate_sales(sales: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return likely duplicate sales recorded under different transaction ids.

    A sale is flagged if it follows one with the same customer and product details by at most
    ``within_seconds``. Sales at exactly midnight are excluded, as that denotes an unknown time.
    """
    match_columns = [
        "customer_id",
        "gender",
        "age",
        "product_category",
        "quantity",
        "price_per_unit",
    ]
    sales_with_time = sales.where(
        "sale_ts <> CAST(to_date(sale_ts) AS TIMESTAMP_NTZ)"
    ).select(*match_columns, "sale_ts", "transaction_id", "total_amount")
    groups = OrderedGroups(
        sales_with_time, match_columns, ["sale_ts", "transaction_id"]
    )
    return (
        groups.calculate(
            previous_id=groups.previous("transaction_id"),
            previous_ts=groups.previous("sale_ts"),
        )
        .where(f"sale_ts - previous_ts <= INTERVAL {within_seconds} SECONDS")
        .selectExpr(
            "transaction_id",
            "previous_id",
            "customer_id",
            "INT((sale_ts - previous_ts) DIV INTERVAL 1 SECOND) AS seconds_apart",
            "total_amount",
        )
    )


def estimate_price_limits(sales: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Estimate a plausible price range per category by sigma clipping until no outliers remain.

    Each iteration removes log prices more than ``num_stddevs`` standard deviations from the mean
    of those remaining. It reads only the distinct prices of categories that have not converged.
    """
    prices = stage(
        sales.where("price_per_unit > 0")
        .groupBy("product_category", "price_per_unit")
        .agg(F.expr("count(*) AS sales"), F.expr("ln(price_per_unit) AS level"))
    )
    remaining = prices.selectExpr(
        "*", "0D AS centre", "CAST(NULL AS BIGINT) AS all_sales"
    )
    converged, can_broadcast = [], None
    while True:
        stats, metrics = stage_with_metrics(
            _compute_log_price_stats(remaining, num_stddevs).withColumn(
                "rounds", F.lit(len(converged))
            ),
            F.expr("count_if(has_outliers) AS unsettled"),
        )
        converged.append(stats.where("NOT has_outliers"))
        if not metrics["unsettled"]:
            break
        bounds = stats.where("has_outliers").selectExpr(
            "product_category",
            "centre",
            "all_sales",
            "reach",
            "lowest_price",
            "highest_price",
        )
        # The set of unconverged categories only shrinks, so once broadcastable it stays that way.
        can_broadcast = can_broadcast or fits_broadcast(bounds)
        remaining = lookup_join(
            prices, Lookup(bounds, can_broadcast), ["product_category"]
        ).where(
            "price_per_unit BETWEEN lowest_price AND highest_price AND abs(level - centre) <= reach"
        )
    return reduce(DataFrame.union, converged).selectExpr(
        "product_category",
        "lowest_price",
        "highest_price",
        "rows_kept",
        "all_sales - rows_kept AS rows_removed",
        "rounds",
    )


def _compute_log_price_stats(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute the mean log price (``centre``) and outlier threshold (``reach``) per category."""
    # Shifting by the previous mean keeps the variance numerically stable when prices are close.
    moments = prices.groupBy(
        "product_category", F.expr("centre AS origin"), "all_sales"
    ).agg(
        F.expr("sum(sales) AS rows_kept"),
        F.expr("sum(sales * (level - centre)) / sum(sales) AS shift"),
        F.expr("sum(sales * pow(level - centre, 2)) / sum(sales) AS square"),
        F.expr("min(price_per_unit) AS lowest_price"),
        F.expr("max(price_per_unit) AS highest_price"),
    )
    return moments.selectExpr(
        "product_category",
        "lowest_price",
        "highest_price",
        "rows_kept",
        "coalesce(all_sales, rows_kept) AS all_sales",
        "origin + shift AS centre",
        f"{num_stddevs}D * sqrt(greatest(square - shift * shift, 0)) + 1e-9 AS reach",
        "greatest(centre - ln(lowest_price), ln(highest_price) - centre) > reach AS has_outliers",
    )
