"""Tests against hand-calculated results for four synthetic sales and a synthetic feed."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.samples import record, sale, write_data_dir
from tillbook import publish_star_schema, view_sales
from tillbook.queries.catalog import all_queries
from tillbook.schemas import DASHBOARD_SLICES
from tillbook.sources.datasets import read_table, create_working_copy

OCT_1 = date(2024, 10, 1)
OCT_9 = date(2024, 10, 9)
DEC_1 = date(2024, 12, 1)
YOUNG_CUSTOMER = {
    "customer_id": "A",
    "gender": "Female",
    "age": 20.0,
    "age_group": "18-25",
}
SENIOR_CUSTOMER = {
    "customer_id": "B",
    "gender": "Female",
    "age": 70.0,
    "age_group": "60+",
}
SALES = [
    sale(1, "2024-10-01", **YOUNG_CUSTOMER),
    sale(2, "2024-10-09", product_category="Tea", quantity=2.0, **SENIOR_CUSTOMER),
    sale(3, "2024-12-01", quantity=7.0, **YOUNG_CUSTOMER),
    sale(4, "2024-11-01", customer_id="C", quantity=5.0),
]
FEED = [
    record(transaction_id="5"),
    record(transaction_id="5", quantity="2.0"),
    record(transaction_id="5", quantity="3"),
    record(transaction_id="1"),
    record(transaction_id="6", sale_date="2024-11-30"),
    record(transaction_id="7", age="N/A"),
    record(transaction_id="8", age="121"),
    record(transaction_id="9", sale_date="2025-01-01", received_on=date(2025, 2, 2)),
]
# Expected panel rows, excluding slice_id, for the only saved filter (Female, months 10 to 12).
EXPECTED_PANELS = {
    "slice_kpis": [(100.0, 3, 100 / 3, 2, "Toys")],
    "daily_revenue_ma7": [
        (OCT_1, 10.0, 10.0),
        (OCT_9, 20.0, 15.0),
        (DEC_1, 70.0, 100 / 3),
    ],
    "monthly_revenue": [(2024, 10, "Oct", 30.0), (2024, 12, "Dec", 70.0)],
    "revenue_shares": [
        ("product_category", "Toys", 80.0, 80.0),
        ("product_category", "Tea", 20.0, 20.0),
        ("gender", "Female", 100.0, 100.0),
    ],
    "revenue_by_age_group": [("18-25", 2, 80.0, 80.0), ("60+", 6, 20.0, 20.0)],
    "units_by_month_category": [
        (10, "Oct", "Toys", 1.0),
        (10, "Oct", "Tea", 2.0),
        (12, "Dec", "Toys", 7.0),
    ],
    "revenue_by_category_gender": [("Toys", "Female", 80.0), ("Tea", "Female", 20.0)],
    "order_value_histogram": [
        ("Toys", 1, 10.0, 12.0, 1),
        ("Tea", 6, 20.0, 22.0, 1),
        ("Toys", 30, 68.0, 70.0, 1),
    ],
    "age_histogram": [("Female", 1, 20.0, 22.0, 2), ("Female", 25, 68.0, 70.0, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("worked"),
        stored_sales=SALES,
        raw_sales=[{"src_seq": seq, **values} for seq, values in enumerate(FEED)],
        load_checkpoint=[{"last_processed_date": DEC_1}],
        dashboard_slices=[
            dict(zip(DASHBOARD_SLICES.names, (1, "All", "Female", 10, 12)))
        ],
    )


@pytest.fixture
def query(spark, folder):
    return lambda name: all_queries()[name](spark, folder)


@pytest.mark.parametrize("panel", EXPECTED_PANELS)
def test_dashboard_panels(query, panel):
    assert_same_rows(query(panel).drop("slice_id").collect(), EXPECTED_PANELS[panel])


def test_ad_hoc_filter_metrics_match_saved_filter(query):
    metrics = {row[:4]: row.amount for row in query("dashboard_view").collect()}
    assert len(metrics) == 44
    assert metrics["slice_kpis", "Toys", "", "unique_customers"] == 2
    assert metrics["daily_revenue_ma7", "2024-10-09", "", "moving_average"] == 15
    assert metrics["monthly_revenue", "2024", "12", "revenue"] == 70
    assert metrics["revenue_by_age_group", "60+", "", "band_no"] == 6
    assert metrics["order_value_histogram", "Tea", "6", "bin_high"] == 22


def test_filter_with_no_matches_returns_zero_kpis(spark, folder):
    metrics_df = view_sales(read_table(spark, folder, "stored_sales"), category="Boats")
    assert metrics_df.drop("measure").collect() == [("slice_kpis", "N/A", "", 0)] * 4


def test_dashboard_cube(query):
    cube_df = query("dashboard_cube").where(
        "all_categories AND month_from = 11 AND month_to = 12"
    )
    assert_same_rows(
        cube_df.select(
            "gender", "revenue", "transactions", "unique_customers"
        ).collect(),
        [("All", 120.0, 2, 2), ("Female", 70.0, 1, 1), ("Male", 50.0, 1, 1)],
    )


def test_cohort_retention(query):
    assert_same_rows(
        query("cohort_retention").where("active_customers > 0").collect(),
        [(OCT_1, 0, 2, 2, 1.0, 30.0), (OCT_1, 2, 2, 1, 0.5, 70.0)]
        + [(date(2024, 11, 1), 0, 1, 1, 1.0, 50.0)],
    )


def test_customer_rfm_scores(query):
    assert sorted(query("customer_rfm_scores").collect()) == [
        ("A", "Female", "18-25", 0, 2, 80, 4, 4, 4),
        ("B", "Female", "60+", 53, 1, 20, 1, 1, 1),
        ("C", "Male", "26-35", 30, 1, 50, 2, 1, 2),
    ]


def test_category_growth(query):
    assert sorted(query("category_growth").collect()) == [
        ("Tea", 2024, 10, 20, None, None, 20, 1),
        ("Toys", 2024, 10, 10, None, None, 10, 2),
        ("Toys", 2024, 11, 50, 5, None, 60, 1),
        ("Toys", 2024, 12, 70, 1.4, None, 130, 1),
    ]


def test_load_reconciliation(query):
    feb_1, feb_2 = date(2025, 2, 1), date(2025, 2, 2)
    assert sorted(query("load_reconciliation").collect()) == [
        (feb_1, "already_stored", 1, 20),
        (feb_1, "before_mark", 1, 20),
        (feb_1, "business_rule", 1, None),
        (feb_1, "duplicate", 1, None),
        (feb_1, "inserted", 1, 20),
        (feb_1, "null_required", 1, None),
        (feb_1, "repeated_id", 1, 30),
        (feb_2, "inserted", 1, 20),
    ]


def test_dropped_late_sales(query):
    dropped_df = query("late_sales_lost").select("transaction_id", "mark_at_arrival")
    assert sorted(dropped_df.collect()) == [(6, DEC_1), (9, date(2025, 1, 2))]


def test_delivery_drift(query):
    latest_drift_df = query("delivery_drift").where("received_on = '2025-02-02'")
    assert dict(latest_drift_df.select("field_name", "distance").collect()) == {
        "product_category": 0.25,
        "gender": 0.75,
        "age_group": 0.75,
        "quantity": 0.5,
        "price_per_unit": 0,
    }


def test_publish_star_schema(spark, folder):
    store = create_working_copy(spark, folder, "stored_sales")
    publish_star_schema(store)
    tables = store.star_schema.read()
    row_counts = {name: df.count() for name, df in tables.items()}
    assert row_counts == {"sales": 4, "calendar": 62, "categories": 2, "customers": 3}
    first_customer = tables["customers"].orderBy("valid_from").first()
    assert first_customer == ("A", 1, "Female", "18-25", datetime(2024, 10, 1), None)
