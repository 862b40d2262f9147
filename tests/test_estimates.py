"""Compare sketch and sample estimates with exact results."""

import math

import pytest

from tests.compare import assert_same_rows, fetch, load_sales, get_physical_plan
from tillbook.operators import sampling, sketches
from tillbook.queries import estimates
from tillbook.queries.sql import render_sql


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_customers_per_slice_within_tolerance(spark, data_dir):
    exact = fetch(data_dir, render_sql("slice_kpis")).set_index("slice_id")
    rows = estimates.approx_slice_customers(spark, data_dir).collect()
    assert sorted(row.slice_id for row in rows) == sorted(exact.index)
    for row in rows:
        assert row.transactions == exact.transactions[row.slice_id]
        assert is_close_count(
            row.customers_estimate, exact.unique_customers[row.slice_id]
        )


def test_approx_active_customers_within_tolerance(spark, data_dir):
    exact = fetch(
        data_dir,
        """
        WITH visits AS (SELECT customer_id, sale_ts::DATE AS visit, count(*) AS sales
                        FROM stored_sales GROUP BY ALL),
             days AS (SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE
                          AS day FROM visits),
             firsts AS (SELECT min(visit) AS first_visit FROM visits GROUP BY customer_id)
        SELECT day, coalesce(sum(sales) FILTER (visit = day), 0) AS sales,
               count(DISTINCT customer_id) AS active,
               (SELECT count(*) FROM firsts WHERE first_visit <= day) AS ever
        FROM days LEFT JOIN visits ON visit BETWEEN day - 29 AND day GROUP BY day ORDER BY day
        """,
    )
    rows = sorted(estimates.approx_active_customers(spark, data_dir).collect())
    for row, expected in zip(rows, exact.itertuples(), strict=True):
        assert (row.sale_day, row.transactions) == (expected.day.date(), expected.sales)
        assert is_close_count(row.active_30_days, expected.active)
        assert is_close_count(row.customers_to_date, expected.ever)


def test_approx_percentiles_per_slice_within_tolerance(spark, data_dir):
    sales = fetch(data_dir, render_sql("slice_sales"))
    amounts = {
        key: sorted(group) for key, group in sales.groupby("slice_id").total_amount
    }
    rows = estimates.approx_order_value_percentiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(amounts)
    for row in rows:
        values = amounts[row.slice_id]
        assert row.transactions == len(values)
        lower_index = max(math.floor(len(values) * (row.pct - 0.5) / 100) - 1, 0)
        upper_index = min(
            math.ceil(len(values) * (row.pct + 0.5) / 100), len(values) - 1
        )
        assert values[lower_index] <= row.order_value <= values[upper_index]


def test_approx_frequent_customers_within_tolerance(spark, data_dir):
    exact = load_sales(data_dir).customer_id.value_counts()
    tolerance = math.ceil(0.0002 * exact.sum())
    rows = sorted(estimates.approx_frequent_customers(spark, data_dir).collect())
    top_ids = [row.customer_id for row in rows]
    assert len(set(top_ids)) == 20
    assert rows == sorted(
        rows, key=lambda row: (-row.transactions_estimate, row.customer_id)
    )
    assert all(
        abs(row.transactions_estimate - exact[row.customer_id]) <= tolerance
        for row in rows
    )
    assert exact.drop(top_ids).max() <= exact[top_ids].min() + 2 * tolerance


@pytest.mark.parametrize("busy_ids", [1, 6, 25])
def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(
    spark, busy_ids
):
    sales_df = spark.range(300_000).selectExpr(
        f"STRING(IF(id % 100 < {busy_ids}, id % 100, -id)) AS customer_id"
    )
    top_customers_df = sketches.estimate_frequent_customers(sales_df)
    assert get_physical_plan(top_customers_df).count("Range (") == 1
    rows = sorted(top_customers_df.collect())
    assert len({row.customer_id for row in rows}) == len(rows) == 20
    assert all(row.transactions_estimate <= 61 for row in rows[busy_ids:])
    for row in rows[:busy_ids]:
        assert int(row.customer_id) >= 0
        assert abs(row.transactions_estimate - 3_000) <= 60


def test_sample_has_exact_stratum_sizes_and_is_representative(spark, data_dir):
    sales = load_sales(data_dir)
    strata = ["product_category", "gender"]
    sample = estimates.stratified_sales_sample(spark, data_dir).toPandas()
    sizes = sales.groupby(strata).size()
    assert sample.transaction_id.is_unique
    assert sample.groupby(strata).size().equals((sizes + 99) // 100)
    assert sample.groupby(strata).sample_weight.sum().tolist() == pytest.approx(
        sizes.tolist()
    )
    if len(sample) >= 1_000:
        for column in ("sale_ts", "total_amount"):
            for quantile in sales[column].quantile([0.1, 0.3, 0.5, 0.7, 0.9]):
                fraction = sample.sample_weight[sample[column] <= quantile].sum() / len(
                    sales
                )
                assert fraction == pytest.approx(
                    (sales[column] <= quantile).mean(), abs=0.04
                )


def test_sample_is_unchanged_when_prefilter_yields_too_few_candidates(
    spark, monkeypatch
):
    df = spark.range(20_000).selectExpr("id", "id % 10 AS stratum")
    expected = sampling.stratified_sample(df, ["stratum"], "id").collect()
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", 0)
    actual_df = sampling.stratified_sample(df.repartition(3), ["stratum"], "id")
    assert_same_rows(actual_df.collect(), expected)
