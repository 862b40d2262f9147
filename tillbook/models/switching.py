"""Markov chain model of customers switching between product categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.scratch import stage
from tillbook.models.solvers import power_iteration
from tillbook.operators.customers import build_purchase_histories


def compute_stationary_shares(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each category's stationary probability from customers' consecutive purchases.

    The random walk follows an observed transition with probability ``damping`` and otherwise
    teleports to a uniformly chosen category.
    """
    histories = build_purchase_histories(sales, "product_category")
    # A customer's first sale has a null source, so every category appears as a target.
    transitions = stage(
        histories.calculate(source=histories.previous("product_category"))
        .groupBy("source", F.expr("product_category AS target"))
        .agg(F.expr("count(*) AS moves"))
    )
    outgoing_counts = transitions.groupBy("source").agg(
        F.expr("sum(moves) AS moves_out"),
        F.expr("sum(IF(source = target, moves, 0)) AS moves_staying"),
    )
    transition_probs = transitions.join(outgoing_counts, "source").selectExpr(
        "target AS equation",
        "source AS unknown",
        f"{damping}D * moves / moves_out AS coefficient",
    )
    shares = power_iteration(
        transition_probs, transitions.selectExpr("target AS unknown").distinct()
    )
    return shares.join(outgoing_counts, F.expr("unknown = source"), "left").selectExpr(
        "unknown AS product_category",
        "coalesce(moves_out, 0) AS moves_out",
        "coalesce(moves_staying, 0) AS moves_staying",
        "value AS long_run_share",
    )
