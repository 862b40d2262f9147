"""Recommend categories a customer has not yet purchased, based on peer group popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_count
from tillbook.functions.literals import date_literal

# Peer groups are defined by the demographics on each customer's latest sale.
_PEER_GROUP_KEYS = ("gender", "age_group")
# Weight of the prior, in customers. Smooths small peer groups towards overall popularity.
_PRIOR_CUSTOMERS = 50


def recommend(sales: DataFrame, count: int = 3) -> DataFrame:
    """Return each customer's top ``count`` unpurchased categories, ranked by peer popularity.

    A customer who has purchased n categories only needs the peer group's top n + ``count``, so the
    cost scales with purchases rather than with customers times categories.
    """
    latest_sale = (
        f"max(struct(sale_ts, transaction_id, {', '.join(_PEER_GROUP_KEYS)})) AS latest"
    )
    purchased = stage(
        sales.groupBy("customer_id", "product_category").agg(F.expr(latest_sale))
    )
    customers, customer_count = stage_with_count(
        purchased.groupBy("customer_id").agg(
            *[F.expr(f"max(latest).{key} AS {key}") for key in _PEER_GROUP_KEYS],
            F.expr("count(*) AS tried"),
        )
    )
    peer_purchases = purchased.drop("latest").join(customers, "customer_id")
    ranking = Lookup.staged(_rank_for_peers(peer_purchases, customer_count, count))
    candidate_ranks = customers.withColumn(
        "place", F.expr(f"explode(sequence(1, INT(tried) + {count}))")
    )
    return (
        lookup_join(candidate_ranks, ranking, [*_PEER_GROUP_KEYS, "place"])
        .join(purchased, ["customer_id", "product_category"], "left_anti")
        .selectExpr(
            "customer_id",
            "row_number() OVER (PARTITION BY customer_id ORDER BY place) AS row_no",
            "product_category",
        )
        .where(f"row_no <= {count}")
    )


def backtest(sales: DataFrame, count: int = 3, horizon: int = 180) -> DataFrame:
    """Hold out the last ``horizon`` days and flag the recommendations purchased in that period."""
    [(cutoff_date,)] = sales.selectExpr(f"to_date(max(sale_ts)) - {horizon}").collect()
    is_training = F.to_date("sale_ts") <= date_literal(cutoff_date)
    holdout = sales.where(~is_training).selectExpr(
        "customer_id", "product_category", "true AS bought"
    )
    return (
        recommend(sales.where(is_training), count)
        .join(holdout.distinct(), ["customer_id", "product_category"], "left")
        .selectExpr(
            "customer_id", "row_no", "product_category", "bought IS NOT NULL AS is_hit"
        )
    )


def _rank_for_peers(purchases: DataFrame, customer_count: int, count: int) -> DataFrame:
    """Rank categories per peer group as ``place``, only as deep as recommendations require."""
    buyers = stage(
        purchases.groupBy(*_PEER_GROUP_KEYS, "product_category").agg(
            F.expr("count(*) AS buyers")
        )
    )
    categories, category_count = stage_with_count(
        buyers.groupBy("product_category")
        .agg(F.expr("sum(buyers) AS all_buyers"))
        .withColumn("rarity", F.expr("-all_buyers"))
    )
    by_popularity = OrderedGroups(
        categories, [], ["rarity", "product_category"], category_count
    )
    global_ranking = by_popularity.numbered("place")
    # Categories with no peer purchases rank by global popularity, so only the top ones are needed.
    fallback_categories = (
        buyers.groupBy(*_PEER_GROUP_KEYS)
        .agg(F.expr(f"sequence(1, INT(count(*)) + {count}) AS places"))
        .selectExpr(*_PEER_GROUP_KEYS, "explode(places) AS place")
        .join(global_ranking, "place")
        .selectExpr(*_PEER_GROUP_KEYS, "product_category", "0L AS buyers")
    )
    smoothed_score = (
        f"buyers + {_PRIOR_CUSTOMERS} * all_buyers / {max(customer_count, 1)}"
    )
    return (
        buyers.union(fallback_categories)
        .groupBy(*_PEER_GROUP_KEYS, "product_category")
        .agg(F.expr("sum(buyers) AS buyers"))
        .join(global_ranking.drop("place"), "product_category")
        .selectExpr(
            *_PEER_GROUP_KEYS,
            "product_category",
            f"""row_number() OVER (
                PARTITION BY {', '.join(_PEER_GROUP_KEYS)} ORDER BY {smoothed_score} DESC, product_category) place""",
        )
    )
