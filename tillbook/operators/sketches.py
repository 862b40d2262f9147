"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from tillbook.cluster.scratch import stage_with_metrics
from tillbook.operators.slices import FILTER_LABELS, SETTING_COLUMNS, Slices
from tillbook.schemas import table_schema

CUSTOMER_SKETCHES = table_schema(
    product_category=StringType(),
    gender=StringType(),
    sale_month=IntegerType(),
    transactions=LongType(),
    customers=BinaryType(),
)

# 2^14 HyperLogLog registers: at most 16 KB, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count.
_FREQUENCY_ERROR_FACTOR = 3.5
# A KLL sketch of size k has a maximum normalised rank error of about 2 / k.
_RANK_ERROR_FACTOR = 2
# Pre-merge the per-task sketches in this many groups so that no single task merges them all.
_NUM_MERGE_GROUPS = 256


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the transaction count and a customer HLL sketch per category, gender and month."""
    return sales.groupBy(*FILTER_LABELS, "sale_month").agg(*_count_and_sketch_aggs())


def estimate_slice_customers(sketches: DataFrame, settings: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct customers per slice.

    Uses only the output of :func:`build_customer_sketches`. Identical settings are deduplicated
    first, because merge order can affect an estimate.
    """
    unique_slices = settings.groupBy(*SETTING_COLUMNS).agg(
        F.expr("min(slice_id) AS slice_id")
    )
    estimates = (
        Slices(unique_slices)
        .tag(sketches)
        .groupBy("slice_id")
        .agg(
            F.expr("sum(transactions) AS transactions"),
            _estimate_distinct_customers("customers_estimate"),
        )
    )
    return (
        settings.join(
            unique_slices.join(estimates, "slice_id").drop("slice_id"),
            list(SETTING_COLUMNS),
            "left",
        )
        .select("slice_id", "transactions", "customers_estimate")
        .fillna(0)
    )


def estimate_active_customers(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate rolling ``window_days`` and cumulative distinct customers for each calendar day.

    Sales are scanned once to build daily sketches, which all later steps use.
    """
    daily_sketches, metrics = stage_with_metrics(
        sales.groupBy(F.expr("unix_date(to_date(sale_ts)) AS day")).agg(
            *_count_and_sketch_aggs()
        ),
        F.expr("coalesce(max(day), 0) AS last_day"),
    )
    rolling_df = (
        daily_sketches.selectExpr(
            f"explode(sequence(day, day + {window_days - 1})) AS day", "customers"
        )
        .where(f"day <= {metrics['last_day']}")
        .groupBy("day")
        .agg(_estimate_distinct_customers("active"))
    )
    cumulative_df = daily_sketches.selectExpr(
        "day AS selling_day",
        "transactions",
        "hll_sketch_estimate(hll_union_agg(customers) OVER (ORDER BY day)) AS customers_to_date",
        "coalesce(lead(day) OVER (ORDER BY day) - 1, day) AS unchanged_until",
    ).withColumn("day", F.expr("explode(sequence(selling_day, unchanged_until))"))
    return cumulative_df.join(rolling_df, "day", "left").selectExpr(
        "date_from_unix_date(day) AS sale_day",
        "IF(day = selling_day, transactions, 0) AS transactions",
        f"coalesce(active, 0) AS active_{window_days}_days",
        "customers_to_date",
    )


def estimate_slice_percentiles(
    sales: DataFrame,
    settings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order value percentiles per slice, each within ``rank_error`` of its true rank."""
    sketch_size = math.ceil(_RANK_ERROR_FACTOR / rank_error)
    stack_args = [
        f"{pct}, kll_sketch_get_quantile_double(sketch, {pct / 100}D)"
        for pct in percentiles
    ]
    orders = sales.select(
        *FILTER_LABELS, "sale_month", "total_amount", "transaction_id"
    )
    return (
        _with_merge_group(Slices(settings).tag(orders))
        .groupBy("slice_id", "merge_group")
        .agg(F.expr(f"kll_sketch_agg_double(total_amount, {sketch_size}) AS sketch"))
        .groupBy("slice_id")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"))
        .selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (pct, order_value)",
        )
        .withColumn("transactions", F.expr("kll_sketch_get_n_double(sketch)"))
        .select("slice_id", "pct", "transactions", "order_value")
    )


def estimate_frequent_customers(
    sales: DataFrame, top_k: int = 20, max_error: float = 0.0002
) -> DataFrame:
    """Estimate the most frequent customers, with count errors of at most ``max_error`` of all sales.

    Sales are scanned once, and only sketches are shuffled. An id missing from the sketch has a
    count of at most twice the sketch's error bound, which is set to half of ``max_error``. If the
    sketch returns too few ids, any others are therefore within tolerance, so the scan also collects
    fallback ids to pad the result, each with a count of one.
    """
    num_counters = max(math.ceil(2 * _FREQUENCY_ERROR_FACTOR / max_error), top_k)
    fallback_aggs = {
        f"spare_{n}": F.expr(f"max(IF(lot = {n}, customer_id, NULL))")
        for n in range(top_k)
    }
    merged = (
        _with_merge_group(
            sales.selectExpr("customer_id", f"pmod(hash(customer_id), {top_k}) lot")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(customer_id, {num_counters}) AS sketch"),
            *[agg.alias(name) for name, agg in fallback_aggs.items()],
        )
        .groupBy(F.lit("all sales"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.array_compact(F.array(*map(F.max, fallback_aggs))).alias("spares"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {top_k})"
    return (
        merged.selectExpr(
            f"inline({top_k_expr} || transform(spares, id -> (id AS item, 1L AS count)))"
        )
        .groupBy(F.expr("item AS customer_id"))
        .agg(F.expr("max(count) AS transactions_estimate"))
        .selectExpr(
            "row_number() OVER (ORDER BY transactions_estimate DESC, customer_id) AS row_no",
            "*",
        )
        .where(f"row_no <= {top_k}")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _NUM_MERGE_GROUPS)


def _count_and_sketch_aggs() -> list[Column]:
    # Hash the id first, because the HLL sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(customer_id), {_HLL_LG_CONFIG_K})"
    return [F.expr("count(*) AS transactions"), F.expr(f"{sketch_expr} AS customers")]


def _estimate_distinct_customers(alias: str) -> Column:
    return F.expr(f"hll_sketch_estimate(hll_union_agg(customers)) AS {alias}")
