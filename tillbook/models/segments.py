"""K-means customer segmentation on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.customers import with_recency

_RFM_FEATURES = ("recency_days", "transactions", "revenue")
_MAX_KMEANS_ATTEMPTS = 5


def segment_customers(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each customer a 1-based k-means ``segment`` from standardised log RFM features.

    K-means can produce empty clusters. If so, it is retried with a new seed, and the model with
    the most non-empty clusters is used.
    """
    customers = with_recency(
        sales.groupBy("customer_id").agg(
            F.expr("to_date(max(sale_ts)) AS last_day"),
            F.expr("count(*) AS transactions"),
            F.expr("sum(total_amount) AS revenue"),
        )
    ).select("customer_id", *_RFM_FEATURES)
    features_df = customers.withColumn("point", _standardise_features(customers))
    k = features_df.select("point").distinct().limit(num_segments).count()
    if k < 2:
        return customers.withColumn("segment", F.lit(1))

    features_df = features_df.withColumn("features", array_to_vector(F.col("point")))
    models_by_cluster_count = {}
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=100, tol=0.01).fit(
            features_df
        )
        models_by_cluster_count[
            sum(size > 0 for size in model.summary.clusterSizes)
        ] = model
        if k in models_by_cluster_count:
            break
    best_model = models_by_cluster_count[max(models_by_cluster_count)]
    return best_model.transform(features_df).selectExpr(
        *customers.columns, "prediction + 1 AS segment"
    )


def _standardise_features(customers: DataFrame) -> Column:
    """Return an array of z-scores of the log1p-transformed features, with 0 for constant ones."""
    stats = customers.selectExpr(
        *[
            f"array(avg(log1p({feature})), stddev_pop(log1p({feature})))"
            for feature in _RFM_FEATURES
        ]
    ).first()
    return F.array(
        *[
            F.expr(f"(log1p({feature}) - {mean}D) / {stddev}D" if stddev else "0D")
            for feature, (mean, stddev) in zip(_RFM_FEATURES, stats, strict=True)
        ]
    )
