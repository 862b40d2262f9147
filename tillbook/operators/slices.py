"""Dashboard filters. A slice filters by category, gender and month range, across all years."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage_with_count
from tillbook.functions.literals import create_dataframe
from tillbook.schemas import DASHBOARD_SLICES

ALL = "All"
FILTER_LABELS = ("product_category", "gender")
SETTING_COLUMNS = (*FILTER_LABELS, "month_from", "month_to")

# Longer IN lists are not selective enough to be worth pushing down to the scan.
_MAX_LABELS_IN_FILTER = 64
_CHOICE_COLUMNS = {column: f"_{column}_choice" for column in FILTER_LABELS}


def create_single_slice(
    spark: SparkSession,
    category: str = ALL,
    gender: str = ALL,
    months: tuple[int, int] = (1, 12),
) -> DataFrame:
    """Create a single-row settings DataFrame with ``slice_id`` 1."""
    setting = dict(zip(SETTING_COLUMNS, (category, gender, *months), strict=True))
    return create_dataframe(spark, DASHBOARD_SLICES, {"slice_id": 1, **setting})


class Slices:
    """Saved filter ``settings``, keyed by ``slice_id`` and evaluated together in a single pass."""

    def __init__(self, settings: DataFrame) -> None:
        self.settings = settings

    @cached_property
    def _choices(self) -> Lookup:
        alias_exprs = [
            f"{column} AS {choice_column}"
            for column, choice_column in _CHOICE_COLUMNS.items()
        ]
        return Lookup.of(
            self.settings.selectExpr("slice_id", *alias_exprs, "month_from", "month_to")
        )

    @cached_property
    def envelope(self) -> Column:
        """A pre-filter covering all slices, used for month pruning and predicate pushdown."""
        if not self._choices.small:
            return F.lit(True)
        filter_values = (
            self.settings.select(*SETTING_COLUMNS).dropna().toArrow().to_pydict()
        )
        month_range = min(filter_values["month_from"], default=1), max(
            filter_values["month_to"], default=0
        )
        condition = F.col("sale_month").between(*month_range)
        for column in FILTER_LABELS:
            if (
                ALL not in (labels := set(filter_values[column]))
                and len(labels) <= _MAX_LABELS_IN_FILTER
            ):
                condition &= F.col(column).isin(sorted(labels))
        return condition

    def tag(self, df: DataFrame) -> DataFrame:
        """Return each row once per matching slice, with that slice's ``slice_id``.

        A row matches at most four label pairs, so exploding them allows an equi-join.
        """
        df = df.where(self.envelope)
        for column, choice_column in _CHOICE_COLUMNS.items():
            join_keys_expr = (
                f"IF({column} = '{ALL}', array('{ALL}'), array('{ALL}', {column}))"
            )
            df = df.withColumn(choice_column, F.expr(f"explode({join_keys_expr})"))
        return (
            lookup_join(df, self._choices, list(_CHOICE_COLUMNS.values()))
            .where("sale_month BETWEEN month_from AND month_to")
            .drop(*_CHOICE_COLUMNS.values(), "month_from", "month_to")
        )


def filter_options(sales: DataFrame) -> DataFrame:
    """Return numbered options for each filter: ``All``, then every label in code point order."""
    labels = sales.unpivot([], list(FILTER_LABELS), "filter_name", "label").distinct()
    wildcards = sales.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array{FILTER_LABELS}) AS filter_name",
        f"'{ALL}' AS label",
        "false AS is_stored",
    )
    options, count = stage_with_count(
        labels.selectExpr("*", "true AS is_stored").union(wildcards)
    )
    return (
        OrderedGroups(options, ["filter_name"], ["is_stored", "label"], count)
        .numbered("option_no")
        .selectExpr("filter_name", "INT(option_no) AS option_no", "label")
    )


def aggregate_all_filter_combinations(sales: DataFrame) -> DataFrame:
    """Compute revenue, transactions and exact distinct customers for every filter combination.

    A combination is a category (or all), a gender (or all) and a month range.

    Distinct counts are not additive across months, so each customer's purchase months are encoded
    as a 12-bit mask and customers are counted per mask. Only those counts, at most 4,095 per label
    pair, are matched against the 78 month ranges.
    """
    sales_with_mask = sales.where("sale_month BETWEEN 1 AND 12").withColumn(
        "months", F.expr("shiftleft(1, sale_month)")
    )
    month_mask_agg = F.expr("bit_or(months) AS months")
    sum_aggs = [
        F.expr(f"sum({name}) AS {name}") for name in ("revenue", "transactions")
    ]
    customer_masks = sales_with_mask.groupBy("customer_id", *FILTER_LABELS).agg(
        month_mask_agg
    )
    customer_counts = (
        _cube_by_filter_labels(customer_masks, "customer_id")
        .agg(month_mask_agg)
        .groupBy(*FILTER_LABELS, "months")
        .agg(F.expr("count(*) AS customers"))
    )
    monthly_totals = sales_with_mask.groupBy("months", *FILTER_LABELS).agg(
        F.expr("sum(total_amount) AS revenue"), F.expr("count(*) AS transactions")
    )
    return (
        _cube_by_filter_labels(monthly_totals, "months")
        .agg(*sum_aggs)
        .unionByName(customer_counts, allowMissingColumns=True)
        .withColumn("month_from", F.expr("explode(sequence(1, 12))"))
        .withColumn("month_to", F.expr("explode(sequence(month_from, 12))"))
        .where("months & (shiftleft(2, month_to) - shiftleft(1, month_from)) <> 0")
        .groupBy(*SETTING_COLUMNS)
        .agg(*sum_aggs, F.expr("sum(customers) AS unique_customers"))
        .selectExpr(
            "product_category IS NULL AS all_categories",
            f"coalesce(product_category, '{ALL}') AS product_category",
            "gender IS NULL AS all_genders",
            f"coalesce(gender, '{ALL}') AS gender",
            "month_from",
            "month_to",
            "revenue",
            "transactions",
            "revenue / transactions AS avg_order_value",
            "unique_customers",
        )
    )


def _cube_by_filter_labels(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and every subset of the filter columns. Rolled-up columns are null."""
    column_subsets = [FILTER_LABELS, FILTER_LABELS[:1], FILTER_LABELS[1:], ()]
    return df.groupingSets(
        [[key, *columns] for columns in column_subsets], key, *FILTER_LABELS
    )
