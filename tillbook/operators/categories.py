"""Category analytics: growth, trends, order values and category affinity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups, value_at, rank_values
from tillbook.cluster.scratch import stage, stage_with_count, stage_with_metrics
from tillbook.functions.money import exact_sum

_WORD_BITS = 32


@dataclass(frozen=True)
class DailySales:
    """``revenue`` and ``transactions`` per category and ``day`` (days since 1970-01-01)."""

    rows: DataFrame
    first_day: int
    last_day: int

    def on_calendar(self, first_day: int, last_day: int) -> DataFrame:
        """Return a row per category and day in the range, zero-filling days without sales."""
        categories = self.rows.select("product_category").distinct()
        calendar = categories.selectExpr(
            "*", f"explode(sequence({first_day}, {last_day})) AS day"
        )
        return calendar.join(self.rows, ["product_category", "day"], "left").fillna(0)


def aggregate_daily_sales(sales: DataFrame) -> DailySales:
    """Stage the daily totals per category and record the first and last sale day."""
    daily_totals, day_range = stage_with_metrics(
        sales.groupBy(
            "product_category", F.expr("unix_date(to_date(sale_ts)) AS day")
        ).agg(
            F.expr("sum(total_amount) AS revenue"), F.expr("count(*) AS transactions")
        ),
        F.expr("coalesce(min(day), 0) AS first_day"),
        F.expr("coalesce(max(day), 0) AS last_day"),
    )
    return DailySales(daily_totals, **day_range)


def compute_daily_trend(
    sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return a gap-filled daily series per category, with trailing moving averages of revenue."""
    daily = aggregate_daily_sales(sales)
    day_window = Window.partitionBy("product_category").orderBy("day")
    return daily.on_calendar(daily.first_day, daily.last_day).select(
        "product_category",
        F.date_from_unix_date("day").alias("sale_day"),
        "revenue",
        "transactions",
        *[
            F.avg("revenue")
            .over(day_window.rowsBetween(1 - days, 0))
            .alias(f"mean_{days}_days")
            for days in window_sizes
        ],
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per category with MoM and YoY ratios, YTD total and monthly rank."""
    month_window = Window.partitionBy("product_category").orderBy(
        F.expr("sale_year * 12 + sale_month")
    )
    ytd_window = Window.partitionBy("product_category", "sale_year").orderBy(
        "sale_month"
    )
    rank_window = Window.partitionBy("sale_year", "sale_month").orderBy(F.desc("exact"))
    revenue = F.col("exact").cast("double")

    def growth_ratio(lag_months: int):
        return F.try_divide(
            revenue,
            F.max(revenue).over(month_window.rangeBetween(-lag_months, -lag_months)),
        )

    group_cols = ["product_category", "sale_year", "sale_month"]
    monthly = sales.groupBy(*group_cols).agg(exact_sum("total_amount").alias("exact"))
    return monthly.select(
        *group_cols,
        revenue.alias("revenue"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
        F.sum("exact").over(ytd_window).cast("double").alias("ytd_revenue"),
        F.rank().over(rank_window).alias("month_rank"),
    )


def order_value_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of order value per category.

    Unlike Spark's ``percentile``, this avoids collecting all of a category's values in one task.
    """
    bound_exprs, percentile_exprs = [], []
    for percentile in percentiles:
        scaled_rank = f"{percentile} * (group_rows - 1)"
        lower = f"below_{percentile}"
        upper = f"above_{percentile}"
        bound_exprs += [
            value_at("total_amount", f"{scaled_rank} DIV 100").alias(lower),
            value_at("total_amount", f"{scaled_rank} DIV 100 + 1").alias(upper),
        ]
        fraction = f"{scaled_rank} % 100 / 100"
        percentile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({fraction}) AS p{percentile}"
        )
    return (
        rank_values(sales, ["product_category"], "total_amount")
        .groupBy("product_category", "group_rows")
        .agg(*bound_exprs)
        .selectExpr("product_category", "group_rows AS transactions", *percentile_exprs)
    )


def compute_category_affinity(sales: DataFrame) -> DataFrame:
    """Compute the common customer count, confidence and lift for each ordered category pair.

    Each customer's categories are encoded as a bitset, and identical baskets are counted together.
    Co-occurrences are then summed per bit over the baskets containing each category, so pairs are
    materialised only in the result, never per customer.
    """
    customer_categories = stage(
        sales.select("customer_id", "product_category").distinct()
    )
    buyer_counts, num_categories = stage_with_count(
        customer_categories.groupBy("product_category").agg(F.expr("count(*) buyers"))
    )
    indexed = OrderedGroups(
        buyer_counts, [], ["product_category"], num_categories
    ).numbered("number")
    category_lookup = Lookup.staged(indexed)
    baskets, metrics = stage_with_metrics(
        _build_baskets(
            lookup_join(
                customer_categories,
                category_lookup,
                ["product_category"],
                matches="buyers",
            )
        ),
        F.expr("coalesce(sum(customers), 0) AS everyone"),
    )
    pairs = _count_common_customers(baskets)
    for side in "ab":
        side_lookup = category_lookup.select(
            f"number AS number_{side}",
            f"product_category category_{side}",
            f"buyers buyers_{side}",
        )
        pairs = lookup_join(pairs, side_lookup, [f"number_{side}"])
    return pairs.selectExpr(
        "category_a",
        "category_b",
        "customers_both",
        "customers_both / buyers_a AS confidence",
        f"confidence * {metrics['everyone']} / buyers_b AS lift",
    )


def _build_baskets(customer_categories: DataFrame) -> DataFrame:
    """Return each distinct ``basket`` with its number of ``customers``.

    A basket is a bitset stored as an array of words. Bit b represents category index ``base`` + b.
    """
    return (
        customer_categories.groupBy(
            "customer_id", F.expr(f"number DIV {_WORD_BITS} * {_WORD_BITS} AS base")
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, INT(number % {_WORD_BITS}))) AS bits"))
        .groupBy("customer_id")
        .agg(F.expr("sort_array(collect_list(struct(base, bits))) AS basket"))
        .groupBy("basket")
        .agg(F.expr("count(*) AS customers"))
    )


def _count_common_customers(baskets: DataFrame) -> DataFrame:
    """Count ``customers_both`` per category pair (``number_a``, ``number_b``), omitting zeros."""
    word_indices = f"sequence(word.base, word.base + {_WORD_BITS - 1})"
    set_bit_indices = (
        f"filter({word_indices}, (number, bit) -> getbit(word.bits, bit) = 1)"
    )
    category_indices = f"flatten(transform(basket, word -> {set_bit_indices}))"
    bit_sums = ", ".join(
        f"sum(getbit(bits, {bit}) * customers)" for bit in range(_WORD_BITS)
    )
    return (
        baskets.selectExpr("*", f"explode({category_indices}) AS number_a")
        .selectExpr("number_a", "customers", "inline(basket)")
        .groupBy("number_a", "base")
        .agg(F.expr(f"array({bit_sums}) AS sums"))
        .selectExpr("number_a", "base", "posexplode(sums) AS (bit, customers_both)")
        .selectExpr("number_a", "base + bit AS number_b", "customers_both")
        .where("customers_both > 0 AND number_a <> number_b")
    )
