"""Daily revenue history and the 60-day forecast.

The history is the clean sales of the six calendar months up to the latest
order date, rolled up to one row per day with sales. Only the window filter
and the first, partial aggregation touch line-level data; everything after
works on at most one row per day (per group), so the ordered windows below
never see more than a few hundred rows per group whatever the input size.

The anchor date is the latest order date in the data, never the clock. Pass
``as_of`` to fix it (for example to rerun an old day: later rows are left
out); the window then reaches the Parquet scan as literal bounds, so row
groups outside it are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_part, exact_sum, exact_sum_or_null, large_part, round_cents

WINDOW_MONTHS = 6
HORIZON_DAYS = 60
# Simple (not compound) growth per forecast day: about 1% a month.
DAILY_GROWTH = 0.00033
MOVING_ROWS = 7

HISTORY_COLUMNS = ("date", "actual_revenue", "order_count", "rolling_7d_avg", "data_type", "forecast_revenue")
COMBINED_COLUMNS = ("date", "actual_revenue", "rolling_7d_avg", "order_count", "data_type", "forecast_revenue")


def anchor_date(clean: DataFrame, col: str = "order_date") -> dt.date | None:
    """The latest order date, computed once so every output of a run shares it."""
    return clean.agg(F.max(col)).first()[0]


def cutoff_date(anchor: dt.date, months: int = WINDOW_MONTHS) -> dt.date:
    """``anchor`` minus whole calendar months, the day clamped to the month's end."""
    y, m = divmod(anchor.year * 12 + anchor.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(anchor.day, last))


def trailing_months(clean: DataFrame, months: int = WINDOW_MONTHS, col: str = "order_date",
                    as_of: dt.date | None = None, anchor: Column | None = None) -> DataFrame:
    """Rows on or after the anchor minus ``months`` calendar months (inclusive).

    The anchor is ``as_of`` when given (literal bounds, pushed to the scan;
    rows after ``as_of`` are left out), else ``anchor`` (for example
    ``cleaning.latest_order_date``), else the latest date in ``clean`` as a
    scalar subquery: Spark computes the one maximum first and then filters,
    with no join.
    """
    if as_of is not None:
        return clean.filter(F.col(col).between(F.lit(cutoff_date(as_of, months)), F.lit(as_of)))
    if anchor is None:
        anchor = clean.agg(F.max(col)).scalar()
    return clean.filter(F.col(col) >= F.add_months(anchor, -months))


def daily_totals(window: DataFrame, date_col: str = "order_date", by: tuple[str, ...] = ()) -> DataFrame:
    """Per day with sales: ``actual_revenue`` (exact sum, cents) and
    ``order_count`` (rows with an order id, not distinct orders)."""
    return (
        window.groupBy(*by, F.col(date_col).alias("date"))
        .agg(
            round_cents(exact_sum("sales")).alias("actual_revenue"),
            F.count("order_id").alias("order_count"),
        )
    )


def rolling_average(daily: DataFrame, rows: int = MOVING_ROWS, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rolling_7d_avg``: mean revenue of this row and up to ``rows`` - 1
    earlier rows in date order, rounded to cents. Rows, not calendar days."""
    w = Window.partitionBy(*by).orderBy("date").rowsBetween(-(rows - 1), 0)
    exact = F.sum(exact_part("actual_revenue")).over(w).cast("double")
    large = F.sum(large_part("actual_revenue")).over(w)
    total = F.coalesce(exact + large, exact, large)
    mean = total / F.count("actual_revenue").over(w)
    return daily.withColumn("rolling_7d_avg", round_cents(mean))


def daily_averages(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean daily revenue (unrounded; the forecast base) and mean daily order
    count over observed days. Null when there are no days."""
    return daily.groupBy(*by).agg(
        (exact_sum_or_null("actual_revenue") / F.count(F.lit(1))).alias("avg_daily_revenue"),
        F.avg("order_count").alias("avg_daily_orders"),
    )


def future_dates(anchor: Column, horizon: int = HORIZON_DAYS) -> Column:
    """Array of (day_number, date) for the ``horizon`` days after ``anchor``."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda i: F.struct(i.alias("day_number"), F.date_add(anchor, i).alias("date")),
    )


def forecast_rows(bases: DataFrame, horizon: int = HORIZON_DAYS, rate: float = DAILY_GROWTH) -> DataFrame:
    """Expand rows holding ``anchor`` and ``base`` into ``horizon`` forecast rows:
    ``forecast_revenue = base * (1 + rate * day_number)`` in cents. Rows without
    an anchor or a base (no history) give no forecast."""
    keep = [c for c in bases.columns if c not in ("anchor", "base")]
    days = bases.filter(F.col("anchor").isNotNull() & F.col("base").isNotNull()).select(
        *keep, "base", F.explode(future_dates(F.col("anchor"), horizon)).alias("d"))
    value = F.col("base") * (F.lit(1.0) + F.lit(float(rate)) * F.col("d.day_number").cast("double"))
    return days.select(
        *keep,
        "base",
        F.col("d.day_number").alias("day_number"),
        F.col("d.date").alias("date"),
        round_cents(value).alias("forecast_revenue"),
        F.lit("Forecast").alias("data_type"),
    )


def forecast_bases(daily: DataFrame, anchor: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group: the common ``anchor`` and the group's unrounded base."""
    return daily_averages(daily, by).select(*by, anchor.alias("anchor"), F.col("avg_daily_revenue").alias("base"))


def growth_forecast(daily: DataFrame, anchor: Column, horizon: int = HORIZON_DAYS,
                    rate: float = DAILY_GROWTH) -> DataFrame:
    """Forecast rows (date, forecast_revenue, data_type) from the daily history."""
    return forecast_rows(forecast_bases(daily, anchor), horizon, rate).select("date", "forecast_revenue", "data_type")


def history_rows(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """History table: daily totals and moving average, tagged 'Historical'."""
    return rolling_average(daily, by=by).select(
        *by, *HISTORY_COLUMNS[:4],
        F.lit("Historical").alias("data_type"),
        F.lit(None).cast("double").alias("forecast_revenue"),
    )


def combine_history_forecast(history: DataFrame, forecast: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """History then forecast as one table; the columns each side lacks are null."""
    cols = [*by, *COMBINED_COLUMNS]
    return history.select(*cols).unionByName(forecast, allowMissingColumns=True).select(*cols)


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Base revenue, first and last forecast values and the total of the
    forecast, from the rows of ``forecast_rows``. No forecast: all null."""
    return forecast.agg(
        F.max("base").alias("base_revenue"),
        F.min_by("forecast_revenue", "day_number").alias("first_day_forecast"),
        F.max_by("forecast_revenue", "day_number").alias("last_day_forecast"),
        exact_sum_or_null("forecast_revenue").alias("forecast_total"),
    )


def fitted_trend(history: DataFrame, anchor: Column, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Least-squares line through daily revenue, projected ``horizon`` days past
    ``anchor``. ``t`` counts days from the first history date; each observed day
    weighs 1. Needs at least two history days."""
    first = history.agg(F.min("date")).scalar()
    t = F.datediff(F.col("date"), first).cast("double")
    y = F.col("actual_revenue")
    stats = history.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"),
    )
    n, st, sy, stt, sty = (F.col(c) for c in ("n", "st", "sy", "stt", "sty"))
    slope = (n * sty - st * sy) / (n * stt - st * st)
    fit = stats.filter(n >= 2).select(
        slope.alias("b"), ((sy - slope * st) / n).alias("a"), anchor.alias("anchor"), first.alias("first"))
    days = fit.select("a", "b", "first", F.explode(future_dates(F.col("anchor"), horizon)).alias("d"))
    tt = F.datediff(F.col("d.date"), F.col("first")).cast("double")
    return days.select(F.col("d.date").alias("date"), round_cents(F.col("a") + F.col("b") * tt).alias("trend_revenue"))


def forecast_backtest(clean: DataFrame, anchor: Column, holdout: int = HORIZON_DAYS,
                      months: int = WINDOW_MONTHS, rate: float = DAILY_GROWTH) -> DataFrame:
    """How well each forecast method would have predicted the last ``holdout`` days.

    The split date is ``anchor`` minus ``holdout`` days. Both methods see only
    the ``months`` calendar months up to the split (the trailing window as of
    that day) and forecast the ``holdout`` days after it: the growth forecast
    and the fitted trend. They are scored on the days after the split that
    have sales: ``days``, mean absolute error ``mae``, mean signed error
    ``bias`` (forecast minus actual), both in cents, and ``mape``, the mean of
    absolute error over actual revenue on days with positive revenue.
    """
    split = F.date_sub(anchor, holdout)
    day = F.col("order_date")
    train = clean.filter((day >= F.add_months(split, -months)) & (day <= split))
    daily_train = daily_totals(train)
    growth = forecast_rows(forecast_bases(daily_train, split), holdout, rate).select(
        "date", F.lit("growth").alias("method"), F.col("forecast_revenue").alias("predicted"))
    trend = fitted_trend(history_rows(daily_train), split, holdout).select(
        "date", F.lit("fitted_trend").alias("method"), F.col("trend_revenue").alias("predicted"))
    actual = daily_totals(clean.filter((day > split) & (day <= anchor))).select("date", "actual_revenue")
    scored = growth.unionByName(trend).join(actual, "date", "inner")
    err = F.col("predicted") - F.col("actual_revenue")
    return scored.groupBy("method").agg(
        F.count(F.lit(1)).alias("days"),
        round_cents(F.avg(F.abs(err))).alias("mae"),
        round_cents(F.avg(err)).alias("bias"),
        F.round(F.avg(F.when(F.col("actual_revenue") > 0, F.abs(err) / F.col("actual_revenue"))), 6).alias("mape"),
    )
