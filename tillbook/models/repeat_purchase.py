"""Predict repeat purchases with logistic regression."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.scratch import stage_with_metrics
from tillbook.functions.literals import date_literal

_FEATURES = (
    "log1p(silence)",
    "log1p(tenure)",
    "log1p(purchases)",
    "log1p(last_quarter)",
    "log1p(last_year)",
    # Expected purchases since the customer's last one, given their historical purchase rate.
    "log1p(silence * purchases / (tenure - silence + 30))",
)
# With fewer examples in either class, fall back to the smoothed base rate for all customers.
_MIN_EXAMPLES = 10


def backtest(sales: DataFrame, horizon: int = 90) -> DataFrame:
    """Return each customer's purchase probability and outcome for the last ``horizon`` days."""
    return _predict(sales, horizon, days_ago=horizon)


def predict_repeat_purchases(sales: DataFrame, horizon: int = 90) -> DataFrame:
    """Predict each customer's purchase probability for ``horizon`` days after the last sale day."""
    return _predict(sales, horizon, days_ago=0).drop("bought_again")


def _predict(sales: DataFrame, horizon: int, days_ago: int) -> DataFrame:
    """Predict as of the ``days_ago`` cutoff, training on the period that ends at that cutoff."""
    [(last_day,)] = sales.selectExpr("to_date(max(sale_ts))").collect()
    with_days_ago = sales.withColumn(
        "ago", F.datediff(date_literal(last_day or date.min), "sale_ts")
    )
    customers, class_counts = stage_with_metrics(
        with_days_ago.groupBy("customer_id").agg(
            _customer_features_as_of(days_ago + horizon, horizon).alias("earlier"),
            _customer_features_as_of(days_ago, horizon).alias("cut"),
        ),
        F.expr("count_if(earlier.purchases > 0 AND earlier.bought_again) AS returned"),
        F.expr(
            "count_if(earlier.purchases > 0 AND NOT earlier.bought_again) AS stayed_away"
        ),
    )
    training = customers.select("earlier.*").where("purchases > 0")
    return (
        customers.select("customer_id", "cut.*")
        .where("purchases > 0")
        .select(
            "customer_id",
            "bought_again",
            _fit_purchase_probability(training, **class_counts).alias(
                "buy_probability"
            ),
        )
    )


def _customer_features_as_of(days_ago: int, horizon: int) -> Column:
    """Aggregate customer features as of ``days_ago`` and a label for the next ``horizon`` days."""
    in_history = f"ago >= {days_ago}"
    return F.expr(
        f"""struct(
            min(ago - {days_ago}) FILTER (WHERE {in_history}) AS silence,
            max(ago - {days_ago}) FILTER (WHERE {in_history}) AS tenure,
            count_if({in_history}) AS purchases,
            count_if({in_history} AND ago < {days_ago + 90}) AS last_quarter,
            count_if({in_history} AND ago < {days_ago + 365}) AS last_year,
            bool_or(ago BETWEEN {days_ago - horizon} AND {days_ago - 1}) AS bought_again)"""
    )


def _fit_purchase_probability(
    training: DataFrame, returned: int, stayed_away: int
) -> Column:
    """Fit the model and return a probability expression over :func:`_customer_features_as_of`."""
    if min(returned, stayed_away) < _MIN_EXAMPLES:
        return F.lit((returned + 1) / (returned + stayed_away + 2))
    examples = training.select(
        array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        F.expr("DOUBLE(bought_again) AS label"),
    )
    l2_penalty = 1 / (returned + stayed_away)
    model = GeneralizedLinearRegression(family="binomial", regParam=l2_penalty).fit(
        examples
    )
    terms = zip(model.coefficients.toArray().tolist(), _FEATURES, strict=True)
    log_odds = " + ".join(
        [f"{model.intercept}D", *[f"{w}D * {feature}" for w, feature in terms]]
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")
