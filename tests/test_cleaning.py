"""Test both cleaning functions, their quality counters and rules. Invalid records are synthetic."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.samples import create_feed_df, record
from tillbook import AgeBand, CleaningRules, Limits, clean_raw_first, clean_with_report
from tillbook.operators.cleaning import cast_fields
from tillbook.operators.feed_audit import rejected_rows
from tillbook.schemas import CSV_HEADERS, SALES
from tillbook.sources.datasets import read_table


def counters(raw_df, *rules) -> tuple:
    return tuple(clean_with_report(raw_df, *rules).report.first())


def positions(df) -> list[int]:
    return sorted(row.src_seq for row in df.collect())


def test_cleans_typed_columns_with_csv_header_names(spark):
    raw_df = spark.sql(
        """VALUES (8, '2025-05-06', 'K1', 'female', 41, 'toys', 3, 7, 99),
                  (8, '2025-05-06', 'K1', 'female', 41, 'toys', 3, 7, 99),
                  (9, 'tomorrow', 'K2', 'male', 19, 'books', 1, 5, 5),
                  (10, '2025-05-07', 'K3', 'male', 130, 'shoes', 1, 60, 60)"""
    ).toDF(*CSV_HEADERS)
    [row] = clean_with_report(raw_df).rows.select(*SALES.names).collect()
    assert row == (
        8,
        datetime(2025, 5, 6),
        "K1",
        "Female",
        41,
        "Toys",
        3,
        7,
        21,
        "36-45",
        5,
        2025,
    )
    assert counters(raw_df) == (4, 1, 1, 0, 1, 1, 3)
    assert clean_raw_first(raw_df).count() == 1


def test_handles_date_double_and_nan_inputs(spark):
    raw_df = spark.sql(
        """VALUES (4300000001D, DATE '2025-05-06', 5, 'f', 41D, 'toys', 1.5, 2e-7, 0),
                  (2.5D, DATE '2025-05-06', 5, 'f', 41D, 'toys', 1.5, 2e-7, 0),
                  (3D, DATE '2025-05-06', 5, 'f', DOUBLE('NaN'), 'toys', 1.5, 2e-7, 0)"""
    ).toDF(*CSV_HEADERS)
    [row] = clean_with_report(raw_df).rows.collect()
    assert (row.transaction_id, row.customer_id, row.price_per_unit) == (
        4300000001,
        "5",
        2e-7,
    )


def test_typed_and_string_inputs_produce_same_result(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_sales")
    string_result = clean_with_report(raw_df)
    typed_result = clean_with_report(cast_fields(raw_df))
    assert typed_result.report.collect() == string_result.report.collect()
    assert_same_rows(typed_result.rows.collect(), string_result.rows.collect())


@pytest.mark.parametrize("cleaner", [clean_with_report, clean_raw_first])
def test_error_lists_all_missing_columns(spark, cleaner):
    with pytest.raises(ValueError, match="gender, quantity"):
        cleaner(create_feed_df(spark, record()).drop("quantity", "gender"))


def test_deduplicates_before_validating(spark):
    assert counters(create_feed_df(spark, *[record(age="-1")] * 3)) == (
        3,
        2,
        0,
        0,
        1,
        0,
        3,
    )


def test_limits_are_inclusive(spark):
    limits = {"age": (0, 120), "quantity": (0, 1_000), "price_per_unit": (0, 100_000)}
    records = [
        record(**{field: str(value)})
        for field, (low, high) in limits.items()
        for value in (low - 0.01, low, high, high + 0.01)
    ]
    assert positions(clean_with_report(create_feed_df(spark, *records)).rows) == [
        2,
        3,
        6,
        7,
        10,
        11,
    ]


def test_cleaners_differ_on_number_formatting_and_unparseable_totals(spark):
    raw_df = create_feed_df(
        spark,
        record(),
        record(quantity="2.0"),
        record(gender="male"),
        record(total_amount="oops"),
        record(total_amount="N/A"),
        record(transaction_id="T-1"),
    )
    assert positions(clean_with_report(raw_df).rows) == [1, 3]
    assert positions(clean_raw_first(raw_df)) == [1, 2, 3, 4, 6]


@pytest.mark.parametrize("name", ["Till no.", "copies", "record", "drop_reason"])
def test_extra_columns_are_preserved_and_used_in_deduplication(spark, name):
    raw_df = create_feed_df(spark, record(), record(), record()).selectExpr(
        "*", f"src_seq % 2 AS `{name}`"
    )
    for clean_df in (clean_with_report(raw_df).rows, clean_raw_first(raw_df)):
        assert sorted((row.src_seq, row[name]) for row in clean_df.collect()) == [
            (1, 1),
            (2, 0),
        ]
    assert positions(rejected_rows(raw_df)) == [3]


def test_rules_from_settings(spark):
    rules = CleaningRules.from_settings(
        {
            "age": [18, 65],
            "missing_markers": ["", "999"],
            "age_bands": [{"label": "working", "low": 18, "high": 60}],
        }
    )
    assert (rules.age, rules.age_bands) == (
        Limits(18, 65),
        (AgeBand("working", 18, 60),),
    )
    raw_df = create_feed_df(
        spark,
        record(gender="NA"),
        record(age="62"),
        record(age="999"),
        record(age="17"),
    )
    assert counters(raw_df, rules) == (4, 0, 1, 0, 1, 2, 2)
    rows = clean_with_report(raw_df, rules).rows.orderBy("src_seq").collect()
    assert [(row.gender, row.age_group) for row in rows] == [
        ("Na", "working"),
        ("Male", "Unknown"),
    ]


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="low to high"):
        Limits(5, 1)
    with pytest.raises(ValueError, match="date format"):
        CleaningRules(date_formats=())
    with pytest.raises(ValueError, match="Unknown cleaning rules: ages"):
        CleaningRules.from_settings({"ages": [0, 99]})


def test_every_record_is_either_clean_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_sales")
    clean_positions = positions(clean_with_report(raw_df.repartition(5)).rows)
    assert sorted(clean_positions + positions(rejected_rows(raw_df))) == positions(
        raw_df
    )
    assert set(clean_positions) <= set(positions(clean_raw_first(raw_df)))
