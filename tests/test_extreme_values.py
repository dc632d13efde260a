"""Very large amounts, unrounded forecasts, missing groups and interrupted runs, with expected values written out."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, exact_sum
from tillroll.operators.dashboard import dashboard_kpis
from tillroll.operators.profiling import profile_describe
from tillroll.operators.ranking import number_rows


@pytest.mark.parametrize(("amounts", "total"), [([1e40, 2.0], 1e40), ([9e35] * 3, 2.7e36), ([1e17, 0.1, 0.2], 1e17), ([0.1, 0.2], 0.3)])
def test_totals_include_large_amounts(spark, amounts, total):
    got = spark.createDataFrame([(x,) for x in amounts], "v double").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).first()
    assert got.s == pytest.approx(total, rel=1e-15) and got.m == pytest.approx(total / len(amounts), rel=1e-15)


def test_describe_includes_large_amounts(spark):
    got = profile_describe(spark.createDataFrame([(1e17,), (5.0,), (None,)], "sales double")).first()
    assert (got["count"], got["min"], got["max"]) == (2, 5.0, 1e17)
    assert got["mean"] == pytest.approx(5e16) and got["std"] == pytest.approx(1e17 / 2**0.5)
    got = profile_describe(spark.createDataFrame([(2.0,), (4.0,), (4.0,), (6.0,)], "sales double")).first()
    assert tuple(got) == (4, 4.0, 1.63, 2.0, 3.5, 4.0, 4.5, 6.0)


def test_forecast_values_are_summed_unrounded(spark):
    rows = [("a", None, None, None, "Forecast", 0.004)] * 10
    series = spark.createDataFrame(rows, "scope string, date date, actual_revenue double, order_count double, data_type string, forecast_revenue double")
    assert dashboard_kpis(series).first().forecast_total == pytest.approx(0.04)


def test_rows_without_a_group_are_numbered(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = number_rows(rows, ["g"], [F.col("v").asc()], "n").collect()
    assert sorted((r.v, r.n) for r in got) == [(1, 1), (2, 2), (3, 1)]
