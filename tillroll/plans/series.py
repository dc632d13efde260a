"""Queries over the BI daily series, each a function of (spark, data_dir).

The dashboard queries use the range a user picked; the entry points here use
``DEFAULT_RANGE`` and the operators in ``tillroll.operators.dashboard`` take
any range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dashboard
from tillroll.session import checkpoint_root
from tillroll.sources import series as S
from tillroll.sources.csv_io import read_typed_csv, write_csv
from tillroll.sources.publish import Run, published_path

SERIES = "bi_daily_series"
# The date range selected on the dashboard, both ends inclusive.
DEFAULT_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 8, 31))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_series(spark, f"{data_dir.rstrip('/')}/{SERIES}.parquet")


def read_typed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The BI series with its declared schema, order counts as whole numbers."""
    return S.read_typed_series(spark, f"{data_dir.rstrip('/')}/{SERIES}.parquet")


def write_exports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed series as a CSV folder, replacing the previous one, and
    read it back with its schema.

    Each call publishes a new version under one folder of the session's
    checkpoint folder; readers of the published path see the newest whole one.
    """
    root = f"{checkpoint_root(spark)}/series_csv"
    run = Run(spark, root)
    run.write("series", read_typed_series(spark, data_dir), write_csv)
    run.commit()
    return read_typed_csv(spark, published_path(spark, root, "series"), S.SERIES_SCHEMA)


def split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series row tagged as history or forecast."""
    return dashboard.split_series(_series(spark, data_dir))


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of each scope within the dashboard's date range."""
    return dashboard.date_range_filter(_series(spark, data_dir), *DEFAULT_RANGE)


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, moving average and forecast of each scope as named series for a chart."""
    return dashboard.trend_series(_series(spark, data_dir), *DEFAULT_RANGE)


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per day of each scope within the date range."""
    return dashboard.daily_order_volume(_series(spark, data_dir), *DEFAULT_RANGE)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """History revenue of each scope per month within the date range."""
    return dashboard.monthly_revenue(_series(spark, data_dir), *DEFAULT_RANGE)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, mean daily revenue, orders and forecast total per scope."""
    return dashboard.dashboard_kpis(_series(spark, data_dir), *DEFAULT_RANGE)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scope's rows numbered in date order, missing dates last."""
    return dashboard.sort_by_date(_series(spark, data_dir))
