"""Queries behind the sales dashboard, over the BI daily series.

The series holds, per ``scope``, history rows for observed days and forecast
rows after them. A date range chosen on the dashboard filters history rows
only: the forecast total and the forecast line always cover the whole
forecast. Every query here is per scope, computed for all scopes at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_key
from tillroll.functions.money import UNROUNDED, exact_sum
from tillroll.operators.ranking import number_rows

HISTORY_TAG = "Historical"
TREND_SERIES = (
    ("Daily Revenue", "actual_revenue"),
    ("7-Day Rolling Avg", "rolling_7d_avg"),
)
FORECAST_SERIES = ("60-Day Forecast", "forecast_revenue")


def is_history() -> Column:
    """History rows are tagged exactly 'Historical'; any other tag, including
    null, 'historical' or a trailing space, is forecast."""
    return F.col("data_type").eqNullSafe(HISTORY_TAG)


def split_series(series: DataFrame) -> DataFrame:
    """Every row with ``part``: 'history' or 'forecast'."""
    return series.withColumn("part", F.when(is_history(), "history").otherwise("forecast"))


def history_part(series: DataFrame) -> DataFrame:
    return series.filter(is_history())


def forecast_part(series: DataFrame) -> DataFrame:
    return series.filter(~is_history())


def split_parts(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history rows, forecast rows) of the series."""
    return history_part(series), forecast_part(series)


def in_range(start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date range; with either bound missing every row passes. A
    row without a date is outside any range."""
    if start is None or end is None:
        return F.lit(True)
    return F.coalesce(F.col("date").between(F.lit(start), F.lit(end)), F.lit(False))


def date_range_filter(series: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """History rows within the range (null dates dropped when filtering)."""
    return history_part(series).filter(in_range(start, end))


def trend_series(series: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Long table (scope, date, series, value) for a trend chart: revenue and
    moving average of the filtered history, and the whole forecast.

    One scan: each row expands to the series it contributes to.
    """
    def point(name: str, col: str) -> Column:
        return F.struct(F.lit(name).alias("series"), F.col(col).alias("value"))

    history = F.array(*[point(name, col) for name, col in TREND_SERIES])
    forecast = F.array(point(*FORECAST_SERIES))
    chosen = F.when(is_history() & in_range(start, end), history).when(~is_history(), forecast)
    points = series.select("scope", "date", F.explode(chosen).alias("p"))
    return points.select("scope", "date", "p.series", "p.value").filter(
        F.col("date").isNotNull() & F.col("value").isNotNull())


def daily_order_volume(series: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """(scope, date, order_count) of the filtered history, counts as whole numbers."""
    return date_range_filter(series, start, end).select("scope", "date", F.col("order_count").cast("bigint"))


def monthly_revenue(series: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Filtered history revenue per scope and 'yyyy-MM' month."""
    hist = date_range_filter(series, start, end)
    return hist.groupBy("scope", month_key(F.col("date")).alias("month")).agg(
        exact_sum("actual_revenue").alias("revenue"))


def dashboard_kpis(series: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per scope: revenue, mean daily revenue and orders of the filtered history,
    and the total of the whole forecast (null when the scope has no forecast).

    One pass: each figure is a conditional aggregate over the scope's rows.
    History revenue is an exact sum of cent amounts; forecast values are summed unrounded.
    """
    hist = is_history() & in_range(start, end)
    rev = F.when(hist, F.col("actual_revenue"))
    return series.groupBy("scope").agg(
        exact_sum(rev).alias("total_revenue"),
        F.try_divide(exact_sum(rev), F.count(rev).cast("double")).alias("avg_daily_revenue"),
        F.coalesce(F.sum(F.when(hist, F.col("order_count"))), F.lit(0.0)).cast("bigint").alias("total_orders"),
        F.when(F.count_if(~is_history()) > 0,
               exact_sum(F.when(~is_history(), F.col("forecast_revenue")), UNROUNDED)).alias("forecast_total"),
    )


def dashboard_series(combined: DataFrame, categories: DataFrame, regions: DataFrame, months: DataFrame) -> DataFrame:
    """All that the dashboard shows, as (series, label, value).

    ``combined`` is the history and forecast export, the others are category totals, region summary and monthly
    order volume. Labels are dates, months, categories or regions, and empty for single figures. The series
    'Forecast Boundary' names the last history date and has no value. Without rows only the single figures are left.
    """
    series = combined.withColumn("scope", F.lit(""))
    day, nothing = F.col("date").cast("string"), F.lit(None).cast("double")
    # A row without figures, so that there are totals of nothing too.
    blank = combined.sparkSession.range(1).select(F.lit("").alias("scope"), F.lit(HISTORY_TAG).alias("data_type"))
    totals = dashboard_kpis(series.unionByName(blank, allowMissingColumns=True))
    figures = {"Total Revenue": "total_revenue", "Avg Daily Revenue": "avg_daily_revenue", "Total Orders": "total_orders",
               "60-Day Forecast Total": "forecast_total"}

    def named(name: str, rows: DataFrame, label: Column | str, value: Column | str) -> DataFrame:
        return rows.select(F.lit(name), label, value)

    parts = [
        trend_series(series).select("series", day, "value"),
        named("Daily Order Volume", daily_order_volume(series), day, "order_count"),
        named("Forecast Boundary", history_part(series).agg(F.max("date").alias("date")).filter("date is not null"), day, nothing),
        named("Monthly Revenue", monthly_revenue(series), "month", "revenue"),
        named("Total Sales by Category", categories, "category", "total_sales"),
        named("Total Sales by Region", regions, "region", "total_sales"),
        named("Monthly Order Volume", months, month_key(F.col("month_start")), "order_count"),
        *(named(name, totals, F.lit(""), column) for name, column in figures.items()),
    ]
    parts = [part.toDF("series", "label", "value").withColumn("value", F.col("value").cast("double")) for part in parts]
    return reduce(DataFrame.union, parts)


def sort_by_date(series: DataFrame) -> DataFrame:
    """Number each scope's rows by date, null dates last, then by the other
    columns in order (nulls last)."""
    rest = [c for c in series.columns if c not in ("scope", "date")]
    order = [F.col("date").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    return number_rows(series, ["scope"], order, "row_number")
