"""A sales table with customer, product and calendar tables around it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import features

#: What describes each customer and product.
ATTRIBUTES = {"customer": ("customer_name", "segment"), "product": ("category", "sub_category", "product_name")}
CALENDAR_COLUMNS = tuple(c for c in features.FEATURE_COLUMNS if c not in ("shipping_days", "sale_size"))


def _described(clean: DataFrame, dimension: str) -> DataFrame:
    names = ATTRIBUTES[dimension]
    # The least age is the latest order date and, on that date, the largest line id.
    age = F.struct((-F.unix_date("order_date")).alias("days"), F.bitwise_not("row_id").alias("row"))
    rows = clean.filter(F.col(f"{dimension}_id").isNotNull())
    rows = rows.groupBy(F.col(f"{dimension}_id").alias("id"), *names).agg(F.min(age).alias("age"))
    texts = rows.unpivot(["id", "age"], list(names), "attribute", "text")
    texts = texts.groupBy("id", "attribute", "text").agg(F.min("age").alias("age"))
    newest = F.min(F.when(F.col("text").isNotNull(), F.struct("age", "text")))
    return texts.groupBy("id", "attribute").agg(newest["text"].alias("value"), F.count("text").alias("variants")).select(
        F.lit(dimension).alias("dimension"), "id", "attribute", "value", "variants")


def descriptions(clean: DataFrame) -> DataFrame:
    """One value for every attribute of each customer and product, and the number of different texts it has.

    The text of the latest order date counts; of several, that of the largest line id, then the first in code-point
    order. An attribute that is always missing is null. Lines are reduced to the different descriptions of an id first.
    """
    return reduce(DataFrame.unionByName, (_described(clean, dimension) for dimension in ATTRIBUTES))


def dimension_table(described: DataFrame, dimension: str) -> DataFrame:
    """One row per id of a dimension, with its attributes as columns."""
    own = described.filter(F.col("dimension") == dimension).groupBy(F.col("id").alias(f"{dimension}_id"))
    return own.agg(*(F.max(F.when(F.col("attribute") == name, F.col("value"))).alias(name) for name in ATTRIBUTES[dimension]))


def calendar(clean: DataFrame, days_ahead: int = 60) -> DataFrame:
    """Every day from the first order date to ``days_ahead`` days after the last, also those without sales."""
    ends = clean.agg(F.min("order_date").alias("first"), F.date_add(F.max("order_date"), days_ahead).alias("last"))
    days = ends.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    steps = (features.calendar_parts, features.calendar_labels, features.iso_week, features.weekend_flag)
    return reduce(DataFrame.transform, steps, days).select("order_date", *CALENDAR_COLUMNS)


def sales_facts(clean: DataFrame) -> DataFrame:
    """All clean sales lines without what the customer and product tables say."""
    return clean.drop(*(name for names in ATTRIBUTES.values() for name in names))
