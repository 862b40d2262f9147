"""Anomaly scoring to prioritise sales for review.

Implements the histogram-based outlier score (Goldstein and Dengel, 2012): each feature is binned,
and a bin's score is the log ratio of the most frequent bin's count to its own count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage_with_metrics

# Peer group and bin expressions for each feature. Midnight is treated as an unknown time.
_FEATURES = {
    "price": ("product_category", "floor(2 * log1p(price_per_unit))"),
    "quantity": ("product_category", "floor(2 * log1p(quantity))"),
    "time": (
        "STRING(weekday(sale_ts))",
        "IF(sale_ts = CAST(to_date(sale_ts) AS TIMESTAMP_NTZ), NULL, BIGINT(hour(sale_ts)))",
    ),
    "spend": ("product_category", "floor(log1p(total_amount) - usual_spend)"),
}
# Pseudo-count of average sales added to each customer's history to smooth short histories.
_PRIOR_SALES = 3


def score_sales_anomalies(sales: DataFrame) -> DataFrame:
    """Score each sale on price, quantity, time and spend, with the total and top contributor.

    The spend feature compares the order value with the same customer's other orders.
    """
    customers, metrics = stage_with_metrics(
        sales.groupBy("customer_id").agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(log1p(total_amount)) AS log_spend"),
        ),
        F.expr("coalesce(sum(log_spend) / sum(orders), 0) AS average"),
    )
    other_log_spend = (
        f"log_spend - log1p(total_amount) + {_PRIOR_SALES * metrics['average']}D"
    )
    base_cols = [
        "transaction_id",
        "sale_ts",
        "customer_id",
        "product_category",
        "total_amount",
    ]
    bin_structs = [
        f"struct({peers} peers, {bin_expr} band) AS {name}"
        for name, (peers, bin_expr) in _FEATURES.items()
    ]
    scored = (
        lookup_join(sales, Lookup.of(customers), ["customer_id"], matches="orders")
        .withColumn(
            "usual_spend",
            F.expr(f"({other_log_spend}) / (orders - 1 + {_PRIOR_SALES})"),
        )
        .selectExpr(*base_cols, *bin_structs)
    )
    bin_scores = Lookup.staged(
        scored.unpivot([], list(_FEATURES), "trait", "cell")
        .where("cell.band IS NOT NULL")
        .groupBy("trait", "cell.peers", "cell.band")
        .count()
        .selectExpr(
            "*", "ln(max(count) OVER (PARTITION BY trait, peers) / count) AS surprise"
        )
    )
    score_cols = {feature: f"{feature}_surprise" for feature in _FEATURES}
    for feature, score_col in score_cols.items():
        feature_scores = bin_scores.where(F.col("trait") == feature)
        feature_scores = feature_scores.select(
            f"struct(peers, band) AS {feature}", f"surprise AS {score_col}"
        )
        scored = lookup_join(scored, feature_scores, [feature], "left")
    reasons = ", ".join(
        f"struct({score_col} AS size, '{name}' AS trait)"
        for name, score_col in score_cols.items()
    )
    return scored.fillna(0.0, list(score_cols.values())).selectExpr(
        *base_cols,
        *score_cols.values(),
        f"{' + '.join(score_cols.values())} AS score",
        f"IF(score > 0, greatest({reasons}).trait, 'none') AS main_reason",
    )
