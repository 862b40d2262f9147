"""Predict categories for raw feed records from similar historical sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage_with_metrics
from tillbook.functions.labels import tidy_label
from tillbook.operators import cleaning
from tillbook.rules import DEFAULT_RULES, CleaningRules

# Similarity features, most predictive first. Each price band is about 20% wide. Fractional
# quantities (goods sold by weight) share one bucket, and whole quantities of six or more another.
_FEATURES = {
    "price_band": "INT(5 * log1p(price_per_unit))",
    "quantity_kind": "IF(quantity = rint(quantity), INT(least(quantity, 6)), -1)",
    "buyer": "gender",
}
_INPUT_COLUMNS = ("gender", "product_category", "quantity", "price_per_unit")


def suggest_categories(
    sales: DataFrame,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    min_votes: int = 10,
) -> DataFrame:
    """Return the stated and predicted category of each record with a valid price and quantity.

    The prediction is the most frequent category among historical sales with the same features. If
    fewer than ``min_votes`` sales match, back off by dropping features one at a time, last first.
    """
    features = {name: F.expr(expr) for name, expr in _FEATURES.items()}
    feature_names = list(features)
    prefixes = [feature_names[:depth] for depth in range(len(feature_names), -1, -1)]
    grouping_sets = [["product_category", *prefix] for prefix in prefixes]
    top_categories, metrics = stage_with_metrics(
        sales.withColumns(features)
        .groupBy("product_category", *feature_names)
        .count()
        .groupingSets(grouping_sets, "product_category", *feature_names)
        .agg(
            F.expr("sum(count) AS votes"), F.expr("bit_count(grouping_id()) AS let_go")
        )
        .groupBy("let_go", *feature_names)
        .agg(
            F.expr("min(struct(-votes, product_category)).product_category AS winner"),
            F.expr("sum(votes) AS votes"),
        ),
        F.expr(f"max(IF(let_go = {len(feature_names)}, winner, NULL)) AS winner"),
    )

    in_range = cleaning.build_range_checks(rules)
    records = (
        cleaning.cast_fields(raw, rules, _INPUT_COLUMNS)
        .where(in_range["quantity"] & in_range["price_per_unit"])
        .withColumn("gender", tidy_label(F.col("gender")))
        .withColumns(features)
    )
    category_lookup = Lookup.of(top_categories)
    prediction_columns = []
    for backoff_level, join_keys in enumerate(prefixes[:-1]):
        prediction_columns.append(f"guess_{backoff_level}")
        level_lookup = category_lookup.where(
            f"let_go = {backoff_level} AND votes >= {min_votes}"
        )
        records = lookup_join(
            records,
            level_lookup.select(*join_keys, f"winner {prediction_columns[-1]}"),
            join_keys,
            "left",
        )
    return records.select(
        "src_seq",
        tidy_label(F.col("product_category")).alias("stated_category"),
        F.coalesce(*prediction_columns, F.lit(metrics["winner"])).alias(
            "predicted_category"
        ),
    )
