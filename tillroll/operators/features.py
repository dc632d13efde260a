"""Calendar, shipping and sale-size columns of clean sales lines.

Each function adds columns to a DataFrame and can be chained with
``DataFrame.transform``. All are native Spark expressions, evaluated inside
whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates as D

# Sale-size bands: below 50 is Small, below 300 is Medium, anything else Large.
SALE_SIZE_BOUNDS = (50, 300)


def calendar_parts(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add ``year``, ``month_num`` and ``quarter`` of a date."""
    d = F.col(col)
    return df.withColumns({"year": F.year(d), "month_num": F.month(d), "quarter": F.quarter(d)})


def calendar_labels(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add ``month_name`` ('Jan'), ``quarter_label`` ('Q1'), ``day_name``
    ('Monday') and ``month_year`` ('Jan 2024')."""
    d = F.col(col)
    return df.withColumns({
        "month_name": D.month_label(d),
        "quarter_label": D.quarter_label(d),
        "day_name": D.weekday_label(d),
        "month_year": D.month_year_label(d),
    })


def iso_week(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add ``week_num``, the ISO 8601 week (2024-12-30 is week 1)."""
    return df.withColumn("week_num", F.weekofyear(F.col(col)))


def weekend_flag(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add ``is_weekend``: the date is a Saturday or a Sunday."""
    return df.withColumn("is_weekend", D.is_weekend(F.col(col)))


def shipping_days(df: DataFrame, start: str = "order_date", end: str = "ship_date") -> DataFrame:
    """Add ``shipping_days``: whole days from order to shipment, negative when
    shipped first, null without a ship date."""
    return df.withColumn("shipping_days", F.datediff(F.col(end), F.col(start)))


def sale_size_label(sales, bounds: tuple[float, float] = SALE_SIZE_BOUNDS):
    small, medium = bounds
    return (
        F.when(sales < F.lit(small), "Small")
        .when(sales < F.lit(medium), "Medium")
        .otherwise("Large")
    )


def sale_size(df: DataFrame, col: str = "sales", bounds: tuple[float, float] = SALE_SIZE_BOUNDS) -> DataFrame:
    """Add ``sale_size``: Small, Medium or Large by amount. A missing amount
    fails both comparisons and is labelled Large."""
    return df.withColumn("sale_size", sale_size_label(F.col(col), bounds))


def month_bucket(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add ``month_start`` (first day of the month) and ``month_key`` ('2024-07')."""
    d = F.col(col)
    return df.withColumns({"month_start": F.trunc(d, "month"), "month_key": D.month_key(d)})


FEATURE_COLUMNS = (
    "year", "month_num", "month_name", "quarter", "quarter_label", "week_num",
    "day_name", "is_weekend", "shipping_days", "sale_size", "month_year",
)


def add_features(df: DataFrame) -> DataFrame:
    """Add the eleven derived columns of the clean sales table, in table order."""
    d, s = F.col("order_date"), F.col("sales")
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month_num"),
        D.month_label(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        D.quarter_label(d).alias("quarter_label"),
        F.weekofyear(d).alias("week_num"),
        D.weekday_label(d).alias("day_name"),
        D.is_weekend(d).alias("is_weekend"),
        F.datediff(F.col("ship_date"), d).alias("shipping_days"),
        sale_size_label(s).alias("sale_size"),
        D.month_year_label(d).alias("month_year"),
    )
