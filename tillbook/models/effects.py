"""Estimate calendar and categorical effects on sales."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.scratch import stage
from tillbook.models.solvers import solve_conjugate_gradient, solve_fixed_point
from tillbook.operators.categories import aggregate_daily_sales

_SEASON_KEYS = ("product_category", "month")
_RAKING_ITERATIONS = 100


def order_value_effects(sales: DataFrame) -> DataFrame:
    """Fit ln(1 + order value) as a sum of category, gender and age effects by least squares.

    A count and a sum per combination of the three dimensions fully determine the normal equations,
    so the sales table is scanned only once.
    """
    dimensions = ["product_category", "gender", "age_group"]
    effects = "array({})".format(
        ", ".join(f"'{name}=' || {name}" for name in dimensions)
    )
    group_stats = stage(
        sales.where("total_amount >= 0")
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("sum(log1p(total_amount)) AS log_sum"),
        )
    )
    by_effect = group_stats.withColumn("unknown", F.expr(f"explode({effects})"))
    solution = solve_conjugate_gradient(
        by_effect.withColumn("equation", F.expr(f"explode({effects})"))
        .groupBy("equation", "unknown")
        .agg(F.expr("DOUBLE(sum(transactions)) AS coefficient")),
        by_effect.groupBy("unknown").agg(F.expr("sum(log_sum) AS total")),
    )
    return (
        by_effect.join(solution, "unknown")
        .groupBy(
            *dimensions,
            "transactions",
            F.expr("exp(log_sum / transactions) AS actual_level"),
        )
        .agg(F.expr("exp(sum(value)) AS fitted_level"))
    )


def seasonal_expectation(sales: DataFrame) -> DataFrame:
    """Compare each category's daily revenue with a product of month, weekday and year factors.

    Uses iterative proportional fitting. Given the weekday and year factors, each category-month
    factor is the scale that matches its observed total. Each iteration is therefore one small
    aggregation that collects only seven values per year to the driver, for any category count.
    """
    daily_revenue = (
        aggregate_daily_sales(sales)
        .rows.where("revenue > 0")
        .selectExpr(
            "product_category", "date_from_unix_date(day) AS sale_day", "revenue"
        )
        .selectExpr(
            "*",
            "month(sale_day) AS month",
            "year(sale_day) * 7 + weekday(sale_day) slot",
        )
    )
    window = Window.partitionBy(*_SEASON_KEYS)
    expected = (
        F.col("factor") * F.sum("revenue").over(window) / F.sum("factor").over(window)
    )
    return (
        daily_revenue.withColumn("factor", _fit_calendar_factor(daily_revenue))
        .select(
            "product_category",
            "sale_day",
            "revenue",
            expected.alias("expected_revenue"),
        )
        .selectExpr("*", "revenue / expected_revenue AS revenue_ratio")
    )


def _fit_calendar_factor(daily_revenue: DataFrame) -> Column:
    """Fit a factor for each ``slot``, which encodes a (year, weekday) pair."""
    slots, actual = _totals_by_slot(daily_revenue, F.col("revenue"))
    if not len(slots):
        return F.lit(1.0)
    season_totals = stage(
        daily_revenue.groupBy(*_SEASON_KEYS, "slot")
        .agg(F.expr("count(*) AS days"), F.expr("sum(revenue) AS revenue"))
        .groupBy(*_SEASON_KEYS)
        .agg(
            F.expr("sum(revenue) AS revenue"),
            F.expr("collect_list(struct(slot, days)) AS slots"),
        )
    )
    margins = [np.unique(part, return_inverse=True)[1] for part in np.divmod(slots, 7)]

    def build_map_sql(log_factors: np.ndarray) -> str:
        factors = np.exp(np.clip(log_factors, -300, 300)).tolist()
        return f"map({', '.join(f'{s}, {f}D' for s, f in zip(slots, factors, strict=True))})"

    def update_factors(log_factors: np.ndarray) -> np.ndarray:
        factor_map = build_map_sql(log_factors)
        weight = (
            f"aggregate(slots, 0D, (total, s) -> total + s.days * {factor_map}[s.slot])"
        )
        levels = season_totals.selectExpr(f"revenue / {weight} AS level", "slots")
        _, expected = _totals_by_slot(
            levels.selectExpr("level", "inline(slots)"),
            F.expr(f"level * days * {factor_map}[slot]"),
        )
        raked = expected.copy()
        for margin in margins * _RAKING_ITERATIONS:
            raked *= (np.bincount(margin, actual) / np.bincount(margin, raked))[margin]
        updated = log_factors + np.log(raked / expected)
        return updated - updated.mean()

    return F.expr(
        f"{build_map_sql(solve_fixed_point(update_factors, np.zeros(len(slots))))}[slot]"
    )


def _totals_by_slot(df: DataFrame, amount: Column) -> tuple[np.ndarray, np.ndarray]:
    totals = sorted(df.groupBy("slot").agg(F.sum(amount)).collect())
    return np.array([slot for slot, _ in totals]), np.array(
        [total for _, total in totals]
    )
