"""A revenue forecast learnt from weekday and yearly patterns.

Daily revenue is fitted by least squares with a level, a trend, one term for each weekday and
three yearly waves. Spark adds up the products of these terms over all days; the few sums are
solved at once, whatever the number of sales lines.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, exact_sum, round_cents
from tillroll.operators.timeseries import DAILY_GROWTH, HORIZON_DAYS, WINDOW_MONTHS, cutoff_date
from tillroll.session import cut_lineage

WAVES = 3
# Days of history from which on a trend and yearly waves can be told apart.
LONG_HISTORY = 548
# Days that speak against each pattern, so that chance on few days makes none.
DOUBT = 5.0

OUTPUT = "date date, part string, actual_revenue double, growth_revenue double, seasonal_revenue double"


def seasonal_terms(day: Column, origin: dt.date) -> list[Column]:
    """Level, weekdays, trend and yearly waves of a date; the first seven need no long history."""
    years = F.datediff(day, F.lit(origin)) / 365.25
    weekdays = [(F.weekday(day) == number).cast("double") for number in range(1, 7)]
    waves = [wave(years * (2 * math.pi * k)) for k in range(1, WAVES + 1) for wave in (F.cos, F.sin)]
    return [F.lit(1.0), *weekdays, years, *waves]


def fit_patterns(days: DataFrame, origin: dt.date) -> np.ndarray:
    """Weights of ``seasonal_terms`` for ``days`` (date, revenue), one row for each day with sales."""
    terms = seasonal_terms(F.col("date"), origin)
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = days.agg(
        F.datediff(F.max("date"), F.min("date")),
        *(F.sum(terms[i] * terms[j]) for i, j in pairs), *(F.sum(term * F.col("revenue")) for term in terms),
    ).first()
    products, size = np.zeros((len(terms), len(terms))), len(terms)
    for (i, j), value in zip(pairs, sums[1:], strict=False):
        products[i, j] = products[j, i] = value
    used = size if sums[0] >= LONG_HISTORY else 7
    doubt = np.diag([0.0] + [DOUBT] * (used - 1))
    weights = np.zeros(size)
    weights[:used] = np.linalg.solve(products[:used, :used] + doubt, np.array(sums[-size:], float)[:used])
    return weights


def seasonal_forecast(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days from those before them, and as many future days from all.

    One row per calendar day: date, part ('holdout' or 'future'), actual_revenue (exact; null without lines),
    growth_revenue (the growth forecast) and seasonal_revenue, never below zero. Forecasts of held-out days
    use no later line; without earlier lines they are null. No clean rows: no rows.
    """
    spark = clean.sparkSession
    # One row per calendar day from here on.
    days = cut_lineage(clean.groupBy(F.col("order_date").alias("date")).agg(exact_sum("sales").alias("revenue")))
    last = days.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], OUTPUT)
    split = last - dt.timedelta(days=horizon)
    parts = [_part(days, "holdout", split, horizon), _part(days, "future", last, horizon)]
    return parts[0].unionByName(parts[1])


def _part(days: DataFrame, part: str, until: dt.date, horizon: int) -> DataFrame:
    known = days.where(F.col("date") <= F.lit(until))
    latest = known.agg(F.max("date")).first()[0]
    growth = seasonal = F.lit(None).cast("double")
    day = F.col("date")
    if latest is not None:
        recent = known.where(day >= F.lit(cutoff_date(latest, WINDOW_MONTHS)))
        base = recent.agg(exact_mean(round_cents("revenue"))).first()[0]
        growth = round_cents(F.lit(base) * (1 + F.lit(DAILY_GROWTH) * F.datediff(day, F.lit(latest))))
        weights = fit_patterns(known, until)
        fitted = sum((F.lit(float(weight)) * term for weight, term in zip(weights, seasonal_terms(day, until), strict=True)), F.lit(0.0))
        seasonal = round_cents(F.greatest(F.lit(0.0), fitted))
    first, end = until + dt.timedelta(days=1), until + dt.timedelta(days=horizon)
    dates = days.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(end))).alias("date"))
    return dates.join(days, "date", "left").select(
        "date", F.lit(part).alias("part"), F.col("revenue").alias("actual_revenue"),
        growth.alias("growth_revenue"), seasonal.alias("seasonal_revenue"),
    )
