"""The seasonal forecast on held-out days, and forecasts that take in the feed."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from made_up import tables
from oracle import assert_same, rows_of
from tillroll.operators.seasonal import seasonal_forecast
from tillroll.plans import feed, feed_sql, sales
from tillroll.streaming.feed import FEED_SCHEMA


def mean_error(rows, name):
    known = [r for r in rows if r.part == "holdout" and r.actual_revenue is not None]
    return sum(abs(r[name] - r.actual_revenue) for r in known) / len(known)


def test_seasonal_forecast_beats_growth_on_held_out_days(spark):
    clean = sales.clean(spark, f"{data_root()}/sf0.1").select("order_date", "sales").cache()
    rows = seasonal_forecast(clean).collect()
    last = max(r.date for r in rows if r.actual_revenue is not None)
    assert sorted(r.date for r in rows) == [last + dt.timedelta(days=x) for x in range(-59, 61)]
    assert mean_error(rows, "seasonal_revenue") <= 0.6 * mean_error(rows, "growth_revenue")
    # Two years of history are enough.
    recent = clean.filter(F.col("order_date") > F.lit(last - dt.timedelta(days=731)))
    rows = seasonal_forecast(recent).collect()
    assert mean_error(rows, "seasonal_revenue") <= 0.8 * mean_error(rows, "growth_revenue")
    clean.unpersist()


def made_up_days(spark, count, after=lambda day, revenue: revenue):
    """Revenue that follows weekdays and seasons exactly."""
    start, rows = dt.date(2021, 1, 4), []
    for number in range(count):
        day = start + dt.timedelta(days=number)
        revenue = 1000 + 300 * (day.weekday() < 5) + 200 * math.cos(2 * math.pi * number / 365.25)
        rows.append((day, after(number, round(revenue, 2))))
    return spark.createDataFrame(rows, "order_date date, sales double")


def test_held_out_forecasts_do_not_see_later_lines(spark):
    plain = {r.date: r for r in seasonal_forecast(made_up_days(spark, 1000)).collect()}
    changed = {r.date: r for r in seasonal_forecast(made_up_days(spark, 1000, lambda day, x: x * 9 if day > 939 else x)).collect()}
    for day, row in plain.items():
        if row.part == "holdout":
            assert (row.growth_revenue, row.seasonal_revenue) == (changed[day].growth_revenue, changed[day].seasonal_revenue)
            assert abs(row.seasonal_revenue - row.actual_revenue) < 25
        else:
            assert row.actual_revenue is None and row.growth_revenue < changed[day].growth_revenue


@pytest.mark.parametrize("days,known", [(0, None), (1, False), (60, False), (61, True), (200, True)])
def test_short_histories(spark, days, known):
    rows = seasonal_forecast(made_up_days(spark, days)).collect()
    assert len(rows) == (120 if days else 0)
    for row in rows:
        expected = known if row.part == "holdout" else True
        assert (row.growth_revenue is not None) == (row.seasonal_revenue is not None) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_with_feed_matches_reference_sql(spark, folder):
    assert_same(feed.forecast_with_feed(spark, f"{data_root()}/{folder}"), feed_sql.FORECAST_WITH_FEED_SQL, f"{data_root()}/{folder}")


def test_forecast_with_an_empty_feed_is_that_of_the_extract(spark, scratch):
    days = [{"order_date": f"{day:02}/03/2021", "sales": str(day)} for day in range(1, 20)]
    tables(spark, scratch, days)
    spark.createDataFrame([], FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/line_feed.parquet")
    got = feed.forecast_with_feed(spark, scratch).collect()
    assert len(got) == 79 and rows_of(got) == rows_of(sales.forecast_exports(spark, scratch).collect())
