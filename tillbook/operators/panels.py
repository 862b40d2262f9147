"""Aggregations for the dashboard's sales panels, computed for multiple slices at once."""

from collections.abc import Callable, Iterable
from functools import reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage
from tillbook.functions.labels import age_band_number, month_name
from tillbook.functions.money import exact_sum, share_pct
from tillbook.operators.slices import ALL, FILTER_LABELS, Slices, create_single_slice
from tillbook.session import run_concurrently

# The slice filter columns, and the cell grain covering every dimension that a panel groups by.
_FILTER_COLUMNS = (*FILTER_LABELS, "sale_month")
_CELL_KEY = (*_FILTER_COLUMNS, "sale_year", "sale_day", "age_group")
# Measure name -> (aggregate function, source column, SQL function used to roll up cells).
_MEASURES = {
    "revenue": (F.sum, "total_amount", "sum"),
    "exact_revenue": (exact_sum, "total_amount", "sum"),
    "units": (F.sum, "quantity", "sum"),
    "transactions": (F.count, "*", "sum"),
    "lowest_total_amount": (F.min, "total_amount", "min"),
    "highest_total_amount": (F.max, "total_amount", "max"),
    "lowest_age": (F.min, "age", "min"),
    "highest_age": (F.max, "age", "max"),
}
# Key columns that uniquely identify a panel's rows within a slice.
_PANEL_KEYS = {
    "slice_kpis": ["top_category"],
    "order_value_histogram": ["product_category", "bin_no"],
    "age_histogram": ["gender", "bin_no"],
    "daily_revenue_ma7": ["sale_day"],
    "monthly_revenue": ["sale_year", "sale_month"],
    "revenue_shares": ["breakdown", "label"],
    "revenue_by_age_group": ["age_group"],
    "units_by_month_category": ["sale_month", "product_category"],
    "revenue_by_category_gender": ["product_category", "gender"],
}


class _Histogram(NamedTuple):
    value: str
    series: str
    bins: int


_ORDER_VALUE_HISTOGRAM = _Histogram("total_amount", "product_category", 30)
_AGE_HISTOGRAM = _Histogram("age", "gender", 25)


class SalesPanels:
    """Dashboard panels computed from ``sales`` for each slice in ``settings``.

    Sales are pre-aggregated into cells before being matched to slices, so extra slices are cheap.
    With ``share_cells``, the cells for all sales are staged in one scan, and the bins for both
    histograms in another. Scans after the first read only the columns that their panels need,
    and only the months and labels selected by at least one slice.
    """

    def __init__(
        self, sales: DataFrame, settings: DataFrame, share_cells: bool = False
    ) -> None:
        self._slices = Slices(settings)
        self._sales = sales.withColumn("sale_day", F.to_date("sale_ts"))
        self._shared_bins, self._binning = None, Lock()
        self.shared_cells = None
        if share_cells:
            self.shared_cells = stage(self._cells(_CELL_KEY, *_MEASURES))

    def by_name(self) -> dict[str, Callable[[], DataFrame]]:
        """Map each panel name to its method. Panels that must scan the sales are listed first."""
        return {
            "slice_kpis": self.headline_figures,
            "order_value_histogram": self.order_value_histogram,
            "age_histogram": self.age_histogram,
            "daily_revenue_ma7": self.daily_revenue,
            "monthly_revenue": self.monthly_revenue,
            "revenue_shares": self.revenue_shares,
            "revenue_by_age_group": self.revenue_by_age_group,
            "units_by_month_category": self.units_by_month_category,
            "revenue_by_category_gender": self.revenue_by_category_gender,
        }

    def all_figures(self) -> DataFrame:
        """Return all panels in long format, with one row per slice, panel row and ``measure``.

        ``first_key`` and ``second_key`` hold the panel's key columns, cast to strings.
        """
        panels = self.by_name()
        panel_dfs = run_concurrently(self._sales.sparkSession, *panels.values())
        return reduce(DataFrame.union, map(_unpivot_panel, panels, panel_dfs))

    def headline_figures(self) -> DataFrame:
        """Return KPIs for every slice, including empty slices.

        The KPIs are revenue, transactions, average order value, unique customers and top category.
        """
        totals = (
            self._totals(
                ["product_category"], "revenue", "exact_revenue", "transactions"
            )
            .groupBy("slice_id")
            .agg(
                *_reaggregate_measures("revenue", "transactions"),
                F.expr(
                    "min(struct(-exact_revenue, product_category)).product_category AS best"
                ),
            )
        )
        customers = (
            self._slices.tag(
                self._sales.select(*_FILTER_COLUMNS, "customer_id", "transaction_id")
            )
            .groupBy("slice_id")
            .agg(F.expr("count(DISTINCT customer_id) AS customers"))
        )
        return (
            self._slices.settings.join(totals, "slice_id", "left")
            .join(customers, "slice_id", "left")
            .selectExpr(
                "slice_id",
                "coalesce(revenue, 0) AS revenue",
                "coalesce(transactions, 0) AS transactions",
                "coalesce(revenue / transactions, 0) AS avg_order_value",
                "coalesce(customers, 0) AS unique_customers",
                "coalesce(best, 'N/A') AS top_category",
            )
        )

    def daily_revenue(self, window_size: int = 7) -> DataFrame:
        """Return daily revenue and its trailing moving average, skipping days without sales."""
        window = (
            Window.partitionBy("slice_id")
            .orderBy("sale_day")
            .rowsBetween(1 - window_size, 0)
        )
        daily = self._totals(["sale_day"], "revenue")
        return daily.withColumn("moving_average", F.avg("revenue").over(window))

    def monthly_revenue(self) -> DataFrame:
        """Return revenue per year and month."""
        monthly = self._totals(["sale_year", "sale_month"], "revenue")
        return monthly.select(
            "slice_id", "sale_year", "sale_month", _month_name(), "revenue"
        )

    def revenue_shares(self) -> DataFrame:
        """Return revenue and percentage share per category and per gender."""
        return (
            self.revenue_by_category_gender()
            .unpivot(["slice_id", "revenue"], list(FILTER_LABELS), "breakdown", "label")
            .groupBy("slice_id", "breakdown", "label")
            .agg(*_reaggregate_measures("revenue"))
            .withColumn("share_pct", _revenue_share_within("slice_id", "breakdown"))
        )

    def revenue_by_age_group(self) -> DataFrame:
        """Return revenue and percentage share per age band, with the band's display order."""
        return self._totals(["age_group"], "revenue").select(
            "slice_id",
            "age_group",
            age_band_number(F.col("age_group")).alias("band_no"),
            "revenue",
            _revenue_share_within("slice_id").alias("share_pct"),
        )

    def units_by_month_category(self) -> DataFrame:
        """Return units sold per calendar month and category, summed across years."""
        units = self._totals(["sale_month", "product_category"], "units")
        return units.select(
            "slice_id", "sale_month", _month_name(), "product_category", "units"
        )

    def revenue_by_category_gender(self) -> DataFrame:
        """Return revenue per category and gender."""
        return self._totals(list(FILTER_LABELS), "revenue")

    def order_value_histogram(
        self, bins: int = _ORDER_VALUE_HISTOGRAM.bins
    ) -> DataFrame:
        """Count sales per category in equal-width bins over each slice's order value range."""
        return self._histogram(_ORDER_VALUE_HISTOGRAM._replace(bins=bins))

    def age_histogram(self, bins: int = _AGE_HISTOGRAM.bins) -> DataFrame:
        """Count sales per gender in equal-width bins over each slice's age range."""
        return self._histogram(_AGE_HISTOGRAM._replace(bins=bins))

    def _cells(self, dimensions: Iterable[str], *measures: str) -> DataFrame:
        if self.shared_cells is None:
            return self._sales.groupBy(*dimensions).agg(
                *map(_aggregate_measure, measures)
            )
        return self.shared_cells.groupBy(*dimensions).agg(
            *_reaggregate_measures(*measures)
        )

    def _totals(self, dimensions: list[str], *measures: str) -> DataFrame:
        cells = self._cells(dict.fromkeys([*_FILTER_COLUMNS, *dimensions]), *measures)
        return (
            self._slices.tag(cells)
            .groupBy("slice_id", *dimensions)
            .agg(*_reaggregate_measures(*measures))
        )

    def _histogram(self, histogram: _Histogram) -> DataFrame:
        if self.shared_cells is None or histogram not in (
            _ORDER_VALUE_HISTOGRAM,
            _AGE_HISTOGRAM,
        ):
            return _build_histogram_bins(self._bin_counts(histogram), histogram)
        with self._binning:
            if self._shared_bins is None:
                self._shared_bins = stage(
                    self._bin_counts(_ORDER_VALUE_HISTOGRAM, _AGE_HISTOGRAM)
                )
        return _build_histogram_bins(self._shared_bins, histogram)

    def _bin_counts(self, *histograms: _Histogram) -> DataFrame:
        """Count sales per bin for all ``histograms`` in a single scan."""
        value_columns = [histogram.value for histogram in histograms]
        bounds = [
            f"{prefix}_{value}"
            for value in value_columns
            for prefix in ("lowest", "highest")
        ]
        ranges = Lookup.staged(
            self._slices.tag(
                self._cells(_FILTER_COLUMNS, *bounds, "transactions")
            ).selectExpr(
                *_FILTER_COLUMNS,
                "transactions",
                "slice_id",
                *[
                    f"{_MEASURES[b][-1]}({b}) OVER (PARTITION BY slice_id) AS {b}"
                    for b in bounds
                ],
            )
        )
        sales = self._sales.select(*_FILTER_COLUMNS, *value_columns, "transaction_id")
        sales = sales.where(self._slices.envelope)
        histogram_structs = ", ".join(
            f"""struct('{value}' AS histogram, {series} AS series, {bins} AS bins,
                       {value} AS value, lowest_{value} AS lo, highest_{value} AS hi)"""
            for value, series, bins in histograms
        )
        bin_expr = "floor(bins * (value - lo) / (hi - lo)) + 1"
        return (
            lookup_join(sales, ranges, _FILTER_COLUMNS, matches="transactions")
            .selectExpr("slice_id", f"inline(array({histogram_structs}))")
            .withColumn(
                "bin_no", F.expr(f"IF(hi = lo, 1, INT(least({bin_expr}, bins)))")
            )
            .groupBy("slice_id", "histogram", "series", "bin_no", "bins", "lo", "hi")
            .count()
        )


def view_sales(
    sales: DataFrame,
    category: str = ALL,
    gender: str = ALL,
    months: tuple[int, int] = (1, 12),
) -> DataFrame:
    """Return :meth:`SalesPanels.all_figures` for a single ad hoc filter."""
    settings = create_single_slice(sales.sparkSession, category, gender, months)
    filtered_sales = sales.where(Slices(settings).envelope)
    return (
        SalesPanels(filtered_sales, settings, share_cells=True)
        .all_figures()
        .drop("slice_id")
    )


def _build_histogram_bins(bin_counts: DataFrame, histogram: _Histogram) -> DataFrame:
    return bin_counts.where(F.col("histogram") == histogram.value).selectExpr(
        "slice_id",
        f"series AS {histogram.series}",
        "bin_no",
        "lo + (hi - lo) * (bin_no - 1) / bins AS bin_low",
        "lo + (hi - lo) * bin_no / bins AS bin_high",
        "count AS transactions",
    )


def _unpivot_panel(panel: str, rows: DataFrame) -> DataFrame:
    first_key, second_key, *_ = *_PANEL_KEYS[panel], "''"
    values = rows.drop("slice_id", *_PANEL_KEYS[panel])
    measures = [
        f"'{name}', DOUBLE({name})"
        for name, dtype in values.dtypes
        if dtype != "string"
    ]
    return rows.selectExpr(
        "slice_id",
        f"'{panel}' AS panel",
        f"STRING({first_key}) AS first_key",
        f"STRING({second_key}) AS second_key",
        f"stack({len(measures)}, {', '.join(measures)}) AS (measure, amount)",
    )


def _aggregate_measure(name: str) -> Column:
    agg_func, column, _ = _MEASURES[name]
    return agg_func(column).alias(name)


def _reaggregate_measures(*measures: str) -> list[Column]:
    return [F.expr(f"{_MEASURES[name][-1]}({name}) AS {name}") for name in measures]


def _month_name() -> Column:
    return month_name(F.col("sale_month")).alias("month_name")


def _revenue_share_within(*partition_by: str) -> Column:
    return share_pct(
        F.col("revenue"), F.sum("revenue").over(Window.partitionBy(*partition_by))
    )
