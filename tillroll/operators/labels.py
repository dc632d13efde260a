"""One spelling for labels that are written in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ("region", "category", "segment", "ship_mode")


def label_spellings(clean: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """The label of every text of ``columns``: column, text, label and lines, the rows that hold the text.

    Texts are one label if they are equal without the spaces, tabs and line breaks around them and in lower case.
    It is spelled as most rows spell it; of equally common spellings, the first in code-point order counts. Nulls are not listed.
    """
    texts = clean.select(*columns).unpivot([], list(columns), "column", "text").filter(F.col("text").isNotNull())
    counted = texts.groupBy("column", "text").agg(F.count(F.lit(1)).alias("lines"))
    counted = counted.withColumn("spelling", F.regexp_replace("text", r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))
    counted = counted.withColumn("key", F.lower("spelling"))
    spellings = counted.groupBy("column", "key", "spelling").agg(F.sum("lines").alias("n"))
    labels = spellings.groupBy("column", "key").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best"))
    return counted.join(labels, ["column", "key"]).select("column", "text", F.col("best.spelling").alias("label"), "lines")


def conform_labels(clean: DataFrame, spellings: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """``clean`` with the texts of ``columns`` replaced by their labels; every row and all else stays."""
    order = clean.columns
    for name in columns:
        own = spellings.filter(F.col("column") == name).select(F.col("text").alias(name), F.col("label").alias("_label"))
        clean = clean.join(own, name, "left").withColumn(name, F.coalesce("_label", name)).drop("_label")
    return clean.select(*order)
