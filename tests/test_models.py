"""Test model accuracy on holdout sales and check for data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, fetch, load_sales
from tests.samples import create_feed_df, record, sale, create_sales_df, write_data_dir
from tillbook.models import (
    category_repair,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillbook.models.unusual_sales import score_sales_anomalies
from tillbook.queries import models
from tillbook.queries.catalog import all_queries
from tillbook.queries.sql import has_sql, render_sql
from tillbook.sources.datasets import read_table


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def with_last_days_changed(sales, days: int, column: str, value: str):
    [(cutoff,)] = sales.selectExpr(f"to_date(max(sale_ts)) - {days}").collect()
    override_expr = (
        f"IF(to_date(sale_ts) > DATE '{cutoff}', {value}, {column}) AS {column}"
    )
    return sales.selectExpr(f"* EXCEPT ({column})", override_expr)


@pytest.mark.parametrize(
    ("backtest", "days", "column", "value", "outcome"),
    [
        (forecast.backtest, 28, "total_amount", "999", "actual_revenue"),
        (repeat_purchase.backtest, 90, "customer_id", "'WALK-IN'", "bought_again"),
        (recommendations.backtest, 180, "product_category", "'Novelty'", "is_hit"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, data_root, backtest, days, column, value, outcome
):
    sales = read_table(spark, f"{data_root}/sf0.001", "stored_sales")
    perturbed = with_last_days_changed(sales, days, column, value)
    assert_same_rows(
        *[backtest(df).drop(outcome).collect() for df in (sales, perturbed)]
    )


@pytest.mark.parametrize("name", [name for name in all_queries() if not has_sql(name)])
def test_minimal_input_produces_finite_non_null_results(spark, tmp_path, name):
    sales = [sale(1, "2023-01-01", customer_id=""), sale(2, "2024-06-01", quantity=0.0)]
    data_dir = write_data_dir(
        tmp_path, stored_sales=sales, raw_sales=[record(src_seq=1)]
    )
    result = all_queries()[name](spark, data_dir).toPandas()
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert result.notna().all(axis=None)


def test_forecast_beats_recent_mean_baseline(spark, large_dir):
    result = models.revenue_forecast(spark, large_dir).toPandas()
    sales = load_sales(large_dir)
    weeks_ago = (sales.day.max() - sales.day).dt.days // 7
    assert len(result) == 28 * sales.product_category[weeks_ago >= 4].nunique()
    assert result.actual_revenue.sum() == pytest.approx(
        sales.total_amount[weeks_ago < 4].sum()
    )
    prior_revenue = sales.total_amount[weeks_ago.between(4, 7)].sum()
    assert result.baseline_revenue.sum() == pytest.approx(prior_revenue)
    errors = result[["forecast_revenue", "baseline_revenue"]].sub(
        result.actual_revenue, axis=0
    )
    assert (
        errors.forecast_revenue.abs().sum() < 0.9 * errors.baseline_revenue.abs().sum()
    )


def test_forecast_captures_weekly_seasonality(spark):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(70)]
    sales = [sale(n, day, quantity=day.weekday() + 1.0) for n, day in enumerate(days)]
    forecast_dates = [(days[-1] + timedelta(offset)).date() for offset in range(1, 29)]
    assert_same_rows(
        forecast.forecast_revenue(create_sales_df(spark, *sales)).collect(),
        [("Toys", day, 10.0 * (day.weekday() + 1)) for day in forecast_dates],
    )


def test_repeat_purchase_model_beats_base_rate(spark, large_dir):
    result = (
        models.repeat_purchase_model(spark, large_dir)
        .toPandas()
        .set_index("customer_id")
    )
    sales = load_sales(large_dir)
    is_holdout = sales.day > sales.day.max() - timedelta(90)
    assert set(result.index) == set(sales.customer_id[~is_holdout])
    assert (
        result.bought_again == result.index.isin(sales.customer_id[is_holdout])
    ).all()
    brier_score = ((result.buy_probability - result.bought_again) ** 2).mean()
    assert brier_score < 0.7 * result.bought_again.var(ddof=0)


def test_repeat_purchase_predictions_generalise_to_unseen_sales(spark, data_root):
    sales = load_sales(f"{data_root}/sf0.01")
    cutoff = sales.day.max() - timedelta(90)
    stored = read_table(spark, f"{data_root}/sf0.01", "stored_sales")
    result = repeat_purchase.predict_repeat_purchases(
        stored.where(f"to_date(sale_ts) <= '{cutoff:%F}'")
    ).toPandas()
    assert set(result.customer_id) == set(sales.customer_id[sales.day <= cutoff])
    bought_again = result.customer_id.isin(sales.customer_id[sales.day > cutoff])
    assert (
        (result.buy_probability - bought_again) ** 2
    ).mean() < 0.8 * bought_again.var(ddof=0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_lower_inertia_than_revenue_quintiles(spark, data_root, scale):
    result = models.customer_segments(spark, f"{data_root}/{scale}").toPandas()
    features = np.log1p(result[["recency_days", "transactions", "revenue"]])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(result.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.97
    quintiles = pd.qcut(result.revenue.rank(method="first"), 5, labels=False)
    assert compute_inertia(result.segment) < 0.8 * compute_inertia(quintiles)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_identical_customers_share_a_segment_and_no_segment_is_empty(spark, kinds):
    prices = [1.0] * 30 + [1.0, 1.01, 1.02, 50.0, 9e4][:kinds]
    sales = [
        sale(n, customer_id=str(n), price_per_unit=price)
        for n, price in enumerate(prices)
    ]
    rows = segments.segment_customers(create_sales_df(spark, *sales)).collect()
    assert len({(row.revenue, row.segment) for row in rows}) == kinds
    assert {row.segment for row in rows} == set(range(1, kinds + 1))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_category_suggestions_beat_majority_class_baseline(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    result = models.missing_category_model(spark, data_dir).toPandas()
    typed = fetch(data_dir, render_sql("typed_sales"))
    labels = load_sales(data_dir).product_category
    is_valid = typed.quantity.between(0, 1_000) & typed.price_per_unit.between(
        0, 100_000
    )
    assert sorted(result.src_seq) == sorted(typed.src_seq[is_valid])
    assert result.predicted_category.isin(labels).all()
    labelled = result.dropna()
    baseline_accuracy = (labelled.stated_category == labels.mode()[0]).mean()
    assert (
        labelled.stated_category == labelled.predicted_category
    ).mean() > baseline_accuracy + 0.1


def test_category_suggestions_use_fallback_and_ignore_stated_category(spark):
    sales = [sale(n, product_category="Bikes", price_per_unit=900.0) for n in range(10)]
    sales += [sale(n) for n in range(10, 30)]
    raw = create_feed_df(
        spark,
        record(price_per_unit="899", product_category=" toys"),
        record(price_per_unit="899", product_category="N/A", gender=None),
        record(price_per_unit="0"),
    )
    assert_same_rows(
        category_repair.suggest_categories(
            create_sales_df(spark, *sales), raw
        ).collect(),
        [(1, "Toys", "Bikes"), (2, None, "Bikes"), (3, "Toys", "Toys")],
    )


def validate_recommendations_and_score_baseline(
    spark, data_dir: str
) -> tuple[pd.DataFrame, int]:
    """Validate the recommendations and return them with the popularity baseline's hit count."""
    result = (
        models.category_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("row_no")
    )
    sales = load_sales(data_dir)
    is_train = sales.day <= sales.day.max() - timedelta(180)
    train = sales[is_train].groupby("customer_id").product_category.agg(set)
    holdout = sales[~is_train].groupby("customer_id").product_category.agg(set)
    buyer_counts = sales[is_train].groupby("product_category").customer_id.nunique()
    popular = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    recs_by_customer = result.groupby("customer_id").agg(list).to_dict("index")
    baseline_hits = 0
    for customer, seen in train.items():
        candidates, relevant = [c for c in popular if c not in seen], holdout.get(
            customer, set()
        )
        recs = recs_by_customer.get(customer, dict.fromkeys(result.columns, []))
        assert recs["row_no"] == [1, 2, 3][: len(candidates)]
        assert len(set(recs["product_category"]) & set(candidates)) == len(
            recs["row_no"]
        )
        assert recs["is_hit"] == [
            category in relevant for category in recs["product_category"]
        ]
        baseline_hits += len(relevant.intersection(candidates[:3]))
    return result, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    result, baseline_hits = validate_recommendations_and_score_baseline(
        spark, large_dir
    )
    assert result.is_hit.sum() > 1.05 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_small_peer_groups_still_get_full_recommendations(spark, awkward_dir):
    validate_recommendations_and_score_baseline(spark, awkward_dir)


def test_injected_anomalies_score_in_top_percentiles(spark, data_root):
    # Inject synthetic anomalies into the generated sales.
    typical = {"product_category": "Groceries", "price_per_unit": 4.0, "quantity": 2.0}
    anomalies = {
        "price": sale(1, "2024-03-02 12:00", **typical | {"price_per_unit": 4_000.0}),
        "quantity": sale(2, "2024-03-02 12:00", **typical | {"quantity": 900.0}),
        "time": sale(3, "2024-03-02 03:10", **typical),
    }
    sales = read_table(spark, f"{data_root}/sf0.01", "stored_sales")
    scored = score_sales_anomalies(
        sales.union(create_sales_df(spark, *anomalies.values()))
    ).toPandas()
    assert len(scored) == sales.count() + len(anomalies)
    ranks = scored.set_index("transaction_id").rank(numeric_only=True, pct=True)
    for feature, anomaly in anomalies.items():
        assert ranks[f"{feature}_surprise"][anomaly["transaction_id"]] > 0.99
        assert ranks.score[anomaly["transaction_id"]] > 0.9


def test_spend_is_scored_against_customer_history(spark):
    prices = [5.0, 500.0]
    sales = [
        sale(n, customer_id=f"C{n % 2}", price_per_unit=prices[n % 2])
        for n in range(200)
    ]
    outlier = sale(999, customer_id="C0", price_per_unit=500.0)
    top = (
        score_sales_anomalies(create_sales_df(spark, *sales, outlier))
        .orderBy("score", ascending=False)
        .first()
    )
    assert (top.transaction_id, top.main_reason) == (999, "spend")
