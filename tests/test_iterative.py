"""Test iterative algorithms against brute-force pandas and NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, fetch, load_sales
from tests.samples import record, sale, write_data_dir
from tillbook.models import solvers
from tillbook.models.effects import order_value_effects
from tillbook.queries import analytics, audits, models
from tillbook.queries.sql import render_sql


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def compute_reference_clipping(sales: pd.DataFrame):
    priced = sales[sales.price_per_unit > 0]
    for category, prices in priced.groupby("product_category").price_per_unit:
        inliers, iterations = prices, 0
        while True:
            log_prices = np.log(inliers)
            is_inlier = (log_prices - log_prices.mean()).abs() <= 3 * log_prices.std(
                ddof=0
            ) + 1e-9
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        outlier_count = len(prices) - len(inliers)
        yield category, float(inliers.min()), float(inliers.max()), len(
            inliers
        ), outlier_count, iterations


def test_price_limits(spark, data_dir):
    result = audits.price_limits_by_clipping(spark, data_dir)
    assert_same_rows(result.collect(), compute_reference_clipping(load_sales(data_dir)))


@pytest.mark.usefixtures("as_if_large")
def test_price_limits_exclude_masked_outliers(spark, tmp_path):
    prices = [1.1] * 40 + [1.1001, 1.101, 1.11, 1.2, 3.0, 9e4]
    sales = [sale(i, price_per_unit=price) for i, price in enumerate(prices)]
    result = audits.price_limits_by_clipping(
        spark, write_data_dir(tmp_path, stored_sales=sales)
    )
    assert_same_rows(result.collect(), [("Toys", 1.1, 1.1, 40, 6, 6)])


def compute_reference_customer_groups(data_dir: str):
    clean_sales = fetch(data_dir, render_sql("clean_sales_with_report"))
    groups = {customer: {customer} for customer in clean_sales.customer_id}
    for customers in clean_sales.groupby("transaction_id").customer_id.agg(set):
        if len(customers) == 2:
            merged = set().union(*[groups[customer] for customer in customers])
            groups.update(dict.fromkeys(merged, merged))
    return [(customer, min(group), len(group)) for customer, group in groups.items()]


def test_linked_customers(spark, data_dir):
    result = analytics.linked_customer_ids(spark, data_dir)
    assert_same_rows(result.collect(), compute_reference_customer_groups(data_dir))


@pytest.mark.usefixtures("as_if_large")
def test_customer_linking_is_transitive_and_ignores_placeholder_ids(spark, tmp_path):
    buyers = {"1": "ab", "2": "bc", "3": "cC", "4": "aab", "0": "axy", "5": "z"}
    pairs = [(sale_id, buyer) for sale_id, names in buyers.items() for buyer in names]
    raw = [
        record(src_seq=n, transaction_id=i, customer_id=c)
        for n, (i, c) in enumerate(pairs)
    ]
    result = analytics.linked_customer_ids(
        spark, write_data_dir(tmp_path, raw_sales=raw)
    )
    expected = [(name, "C", 4) for name in "abcC"] + [(name, name, 1) for name in "xyz"]
    assert_same_rows(result.collect(), expected)


def test_switching_shares(spark, data_dir):
    sales = load_sales(data_dir).sort_values(["sale_ts", "transaction_id"])
    categories = sorted(set(sales.product_category))
    previous_category = sales.groupby("customer_id").product_category.shift()
    crosstab = pd.crosstab(previous_category.rename("source"), sales.product_category)
    counts = crosstab.reindex(
        index=categories, columns=categories, fill_value=0
    ).to_numpy()
    row_sums = counts.sum(axis=1, keepdims=True)
    teleport = 1 / len(categories)
    transition_matrix = np.where(
        row_sums > 0, 0.85 * counts / row_sums.clip(1) + 0.15 * teleport, teleport
    )
    shares = np.linalg.matrix_power(transition_matrix, 512)[0]
    columns = [
        column.tolist() for column in (row_sums.ravel(), counts.diagonal(), shares)
    ]
    result = models.category_switching_shares(spark, data_dir)
    assert_same_rows(result.collect(), zip(categories, *columns, strict=True))


def test_order_value_effects(spark, data_dir):
    sales = load_sales(data_dir)
    factors = ["product_category", "gender", "age_group"]
    design_matrix = pd.get_dummies(sales[factors]).to_numpy(float)
    sales["actual"] = np.log1p(sales.total_amount)
    sales["fitted"] = (
        design_matrix @ np.linalg.lstsq(design_matrix, sales.actual, rcond=None)[0]
    )
    expected = [
        (
            *key,
            len(group),
            float(np.exp(group.actual.mean())),
            float(np.exp(group.fitted.mean())),
        )
        for key, group in sales.groupby(factors)
    ]
    assert_same_rows(models.order_value_model(spark, data_dir).collect(), expected)


def test_seasonal_expected_revenue(spark, data_dir):
    sales = load_sales(data_dir)
    daily = sales.groupby(
        ["product_category", "day"], as_index=False
    ).total_amount.sum()
    daily = daily[daily.total_amount > 0]
    calendar = daily.day.dt
    margins = [
        [daily.product_category, calendar.month],
        calendar.weekday,
        calendar.year,
    ]
    expected = np.ones(len(daily))
    for group in [
        daily.groupby(margin).ngroup().to_numpy() for margin in margins
    ] * 1_000:
        expected *= (
            np.bincount(group, daily.total_amount) / np.bincount(group, expected)
        )[group]
    columns = (daily.product_category, calendar.date, daily.total_amount, expected)
    assert_same_rows(
        models.seasonal_expected_revenue(spark, data_dir).collect(),
        zip(*columns, daily.total_amount / expected, strict=True),
    )


def test_order_value_effects_with_nearly_collinear_factors(spark):
    sales = spark.range(4_001).selectExpr(
        "STRING(id % 2) AS product_category",
        "STRING(IF(id = 0, 1, id % 2)) AS gender",
        "'' AS age_group",
        "IF(id = 0, 99D, 1 + 3 * (id % 2)) AS total_amount",
    )
    fitted = order_value_effects(sales).select("transactions", "fitted_level")
    assert_same_rows(fitted.collect(), [(1, 100.0), (2_000, 2.0), (2_000, 5.0)])


@pytest.mark.usefixtures("as_if_large")
def test_conjugate_gradient_without_broadcast(spark):
    matrix = spark.sql(
        "VALUES ('x', 'x', 4D), ('x', '', 1D), ('', 'x', 1D), ('', '', 5D)"
    )
    rhs = spark.sql("VALUES ('x', 2D), ('', -9D)").toDF("unknown", "total")
    solution = solvers.solve_conjugate_gradient(
        matrix.toDF("equation", "unknown", "coefficient"), rhs
    )
    assert_same_rows(solution.collect(), [("x", 1.0), ("", -2.0)])


def test_fixed_point_solver_accelerates_slow_convergence():
    rates, iterates = np.array([0.999, 0.9, -0.5]), []

    def update(point):
        iterates.append(point)
        return rates * point + 1

    assert solvers.solve_fixed_point(update, np.zeros(3)) == pytest.approx(
        1 / (1 - rates)
    )
    assert len(iterates) < 15
