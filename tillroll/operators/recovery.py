"""Filling a missing region or category from other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_duplicate_rows

#: Each label that can be filled, and the column whose other lines tell it.
EVIDENCE = {"region": "state", "category": "product_id"}


def recoverable_lines(conformed: DataFrame) -> DataFrame:
    """Distinct lines that have an order date and an amount but lack a region, a category or both."""
    lacking = F.col("region").isNull() | F.col("category").isNull()
    return drop_duplicate_rows(conformed.filter(F.col("order_date").isNotNull() & F.col("sales").isNotNull() & lacking))


def usual_label(clean: DataFrame, label: str, key: str) -> DataFrame:
    """The most frequent ``label`` among the clean lines of every ``key``; of several, the first in code-point order."""
    counted = clean.filter(F.col(key).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(key).agg(F.min(F.struct(-F.col("n"), label))[label].alias(f"usual_{label}"))


def fill_labels(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """``lines`` with missing regions and categories filled from ``clean``, and ``recovered``: both are there now.

    Present values stay, and only clean lines serve as evidence. A line whose state or product is missing or unknown
    keeps its gap.
    """
    columns = lines.columns
    for label, key in EVIDENCE.items():
        usual = usual_label(clean, label, key)
        lines = lines.join(usual, key, "left").withColumn(label, F.coalesce(label, f"usual_{label}"))
    return lines.select(*columns, (F.col("region").isNotNull() & F.col("category").isNotNull()).alias("recovered"))
