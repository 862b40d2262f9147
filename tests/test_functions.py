"""Test column functions for parsing and labelling. Malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from tillbook.functions import labels, parsing
from tillbook.functions.literals import create_dataframe
from tillbook.functions.money import exact_sum
from tillbook.rules import MISSING_MARKERS
from tillbook.schemas import table_schema


def create_single_column_df(spark, values, data_type):
    return create_dataframe(
        spark, table_schema(value=data_type), *[{"value": value} for value in values]
    )


def assert_maps(spark, column_func, expected: dict, data_type=None) -> None:
    df = create_single_column_df(spark, expected, data_type or StringType())
    assert dict(df.select("value", column_func(F.col("value"))).collect()) == expected


def test_missing_to_null_requires_exact_marker_match(spark):
    unchanged = {text: text for text in (" ", " NA", "na", "NAN", "none")}
    assert_maps(
        spark,
        parsing.missing_to_null,
        dict.fromkeys([*MISSING_MARKERS, None]) | unchanged,
    )


def test_parses_ids_as_exact_64_bit_integers(spark):
    valid = {"007": 7, "7.00": 7, "\t+7 \n": 7, "-3": -3, f"{2**63 - 1}.0": 2**63 - 1}
    invalid = [
        "7.5",
        "1e3",
        "7L",
        str(2**63),
        ".0",
        "\N{FULLWIDTH DIGIT SEVEN}",
        "7\x85",
        None,
    ]
    assert_maps(spark, parsing.parse_id, valid | dict.fromkeys(invalid))


def test_parses_numbers(spark):
    valid = {
        " 25 ": 25,
        "1e2": 100,
        "2.": 2,
        "-.5": -0.5,
        "+INF": math.inf,
        "1e999": math.inf,
    }
    invalid = [
        "25d",
        "2f",
        "0x1p3",
        "1,000",
        "NAN",
        ".",
        "1e",
        "$4",
        "9" * 5_000 + "x",
        "",
    ]
    assert_maps(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_default_date_formats_ignore_session_time_zone(spark):
    valid = {
        "2024-1-5": datetime(2024, 1, 5),
        " 2024-02-29 9:05:06\n": datetime(2024, 2, 29, 9, 5, 6),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-01",
        "01/02/2024",
        "2024-01-05T10:00:00",
        "0000-1-1",
    ]
    invalid += ["2024-01-05 10:00", "2024-01-05 24:00:00", "2024-01-05 10:00:00Z"]
    assert_maps(spark, parsing.parse_timestamp, valid | dict.fromkeys(invalid))


def test_custom_date_formats_are_tried_in_order(spark):
    formats = ("M/d/yyyy", "d/M/yyyy", "yyyyMMdd'T'HH.mm")
    expected = {
        "01/02/2025": datetime(2025, 1, 2),
        "13/2/2025": datetime(2025, 2, 13),
        "20240310T02.30": datetime(2024, 3, 10, 2, 30),
        "20240310T02x30": None,
        "2025-01-02": None,
    }
    assert_maps(
        spark, lambda column: parsing.parse_timestamp(column, formats), expected
    )


@pytest.mark.parametrize(
    "date_format", ["yy-M-d", "yyyy-M", "d MMM yyyy", "yyyy-M-d-d"]
)
@pytest.mark.usefixtures("spark")
def test_rejects_unsupported_date_formats(date_format):
    with pytest.raises(ValueError, match=date_format):
        parsing.parse_timestamp(F.col("value"), [date_format])


def test_tidy_label_trims_and_title_cases(spark):
    expected = {
        "non-binary": "Non-Binary",
        "men's wear": "Men'S Wear",
        "4k tv": "4K Tv",
        "HOME&GARDEN": "Home&Garden",
        "\t fEmAle \n": "Female",
        "pet  supplies\N{NO-BREAK SPACE}": "Pet  Supplies",
        "\N{IDEOGRAPHIC SPACE} ": "",
        "ёлки и ИГРУШКИ": "Ёлки И Игрушки",
        "ΚΑΦΕΣ": "Καφες",
        "tea茶set": "Tea茶Set",
        None: None,
    }
    assert_maps(spark, labels.tidy_label, expected)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abzABZ 4-'&\t\xa0éÉÞþÿ×ºßяЯёǆǅŉİıłŁ茶"), min_size=40, unique=True)
)
def test_tidy_label_matches_python_strip_and_title(spark, texts):
    assert_maps(
        spark, labels.tidy_label, {text: text.strip().title() for text in texts}
    )


def test_age_groups(spark):
    typical = {20.0: "18-25", 30.0: "26-35", 40.0: "36-45", 50.0: "46-60", 61.0: "60+"}
    edge_cases = {
        None: "Unknown",
        -1.0: "<18",
        17.9: "<18",
        18.0: "18-25",
        25.5: "60+",
        60.0: "46-60",
    }
    assert_maps(spark, labels.age_group, typical | edge_cases, DoubleType())


def test_age_bands_are_numbered_in_ascending_order(spark):
    expected = {"<18": 1, "18-25": 2, "60+": 6, "Unknown": 7, "": 7}
    assert_maps(spark, labels.age_band_number, expected)


def test_month_names(spark):
    assert_maps(
        spark,
        labels.month_name,
        {1: "Jan", 9: "Sep", 12: "Dec", 13: None},
        IntegerType(),
    )


def test_exact_sum_is_independent_of_partitioning(spark):
    amounts_df = create_single_column_df(
        spark, [0.1, 1e8, 0.2, 0.00005] * 50, DoubleType()
    )
    sums = {
        amounts_df.repartition(n).agg(exact_sum("value")).first()[0] for n in (1, 7)
    }
    assert [str(total) for total in sums] == ["5000000015.0050"]


def test_exact_sum_rounding_matches_decimal_cast(spark):
    amounts_df = spark.range(-5_000, 5_000).selectExpr("id / 1000 * 2.95 AS value")
    edge_cases_df = create_single_column_df(
        spark, [0.99995, 0.99996, -0.00005, 99_999_999.99995, None], DoubleType()
    )
    sums_df = (
        amounts_df.union(edge_cases_df)
        .groupBy("value")
        .agg(
            exact_sum("value").alias("actual"),
            F.expr("sum(CAST(value AS DECIMAL(28, 4))) AS expected"),
        )
    )
    assert sums_df.where("actual IS DISTINCT FROM expected").collect() == []
