"""Forecast daily revenue per category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.categories import DailySales, aggregate_daily_sales

# Exactly 52 weeks, so year-over-year comparisons align on the weekday.
_SEASONAL_PERIOD_DAYS = 364
# Without prior-year history, estimate the level from the last eight weeks.
_RECENT_DAYS = 56
# Pseudo-count added to both sides of the seasonal ratio to shrink sparse categories towards 1.
_PRIOR_SALES = 50


def backtest(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Hold out the last ``horizon`` days and return their forecast, actual and baseline revenue.

    The baseline is the mean daily revenue over the preceding ``horizon`` days.
    """
    daily = aggregate_daily_sales(sales)
    start = daily.last_day - horizon + 1
    return (
        _forecast(daily, start, horizon)
        .join(daily.rows, ["product_category", "day"], "left")
        .selectExpr(
            "product_category",
            "date_from_unix_date(day) AS sale_day",
            "coalesce(revenue, 0) AS actual_revenue",
            "baseline_revenue",
            "forecast_revenue",
        )
    )


def forecast_revenue(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the ``horizon`` days after the last sale day."""
    daily = aggregate_daily_sales(sales)
    return _forecast(daily, daily.last_day + 1, horizon).selectExpr(
        "product_category", "date_from_unix_date(day) AS sale_day", "forecast_revenue"
    )


def _forecast(daily: DailySales, start: int, horizon: int) -> DataFrame:
    """Forecast level * weekday factor * seasonal factor, using only data before ``start``.

    The level is a median because one mistyped price can dominate a day's revenue. The seasonal
    factor is the prior-year ratio of transaction rates in the forecast and lookback windows.
    """
    history_days = start - daily.first_day
    use_seasonality = history_days >= _SEASONAL_PERIOD_DAYS + horizon
    lookback = (
        min(_SEASONAL_PERIOD_DAYS, history_days - _SEASONAL_PERIOD_DAYS)
        if use_seasonality
        else max(min(_RECENT_DAYS, history_days), 1)
    )

    def build_sum_sql(column: str, first_day: int, days: int) -> str:
        return (
            f"sum(IF(day BETWEEN {first_day} AND {first_day + days - 1}, {column}, 0))"
        )

    prior_year_actual = build_sum_sql(
        "transactions", start - _SEASONAL_PERIOD_DAYS, horizon
    )
    prior_year_expected = f"{build_sum_sql('transactions', start - _SEASONAL_PERIOD_DAYS - lookback, lookback)} * {horizon} / {lookback}"
    seasonal_factor = f"({prior_year_actual} + {_PRIOR_SALES}) / ({prior_year_expected} + {_PRIOR_SALES})"
    history = daily.rows.where(f"day < {start}")
    categories = history.groupBy("product_category").agg(
        F.expr(
            f"{build_sum_sql('revenue', start - horizon, horizon)} / {horizon} AS baseline_revenue"
        ),
        F.expr(f"{seasonal_factor if use_seasonality else 1} AS season"),
    )
    weekday_factor = _weekday_factor(history)
    levels = (
        daily.on_calendar(start - lookback, start - 1)
        .groupBy("product_category")
        .agg(
            F.zeroifnull(F.median(F.try_divide("revenue", weekday_factor))).alias(
                "level"
            )
        )
    )
    return (
        categories.join(levels, "product_category")
        .withColumn("day", F.expr(f"explode(sequence({start}, {start + horizon - 1}))"))
        .withColumn("forecast_revenue", F.expr("level * season") * weekday_factor)
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return chain-wide revenue for each row's weekday, relative to the average weekday."""
    revenue = dict(history.groupBy(F.expr("pmod(day, 7)")).sum("revenue").collect())
    average = sum(revenue.values()) / 7
    factors = [
        revenue.get(weekday, 0) / average if average else 1.0 for weekday in range(7)
    ]
    return F.get(F.lit(factors), F.expr("pmod(day, 7)"))
