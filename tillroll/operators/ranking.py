"""Numbering rows in a total order within groups, without one task per group.

``row_number()`` over a window partitioned by a key sends a whole group to one
task, which fails when one key holds a large share of the rows. Here the rows
are range-partitioned on (group, order), which splits a large group over many
tasks, and each row's number is its position inside its task plus the number
of rows of its group in earlier tasks. The range-sorted rows are checkpointed
first, so positions stay the same however often they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def number_rows(df: DataFrame, by: list[str], order: list[Column], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1 to n within each ``by`` group, following ``order``.

    Rows that tie on every ``order`` key are numbered in an arbitrary order, so
    ``order`` should make rows distinct unless tied rows are interchangeable.
    """
    cols = df.columns
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order) + [F.col("_tie").asc()]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_tie", F.rand(7))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
    )
    frozen = cut_lineage(ranged).withColumn("_pos", F.monotonically_increasing_id())
    runs = frozen.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_len"), F.min("_pos").alias("_start"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_len").over(earlier), F.lit(0)))
    runs = runs.select(*(F.col(c).alias(f"_run{place}") for place, c in enumerate(["_part", *by])), "_start", "_before")
    # A missing group value is a group too.
    same = [F.col(c).eqNullSafe(F.col(f"_run{place}")) for place, c in enumerate(["_part", *by])]
    numbered = frozen.join(runs, on=same, how="inner")
    number = (F.col("_pos") - F.col("_start") + F.col("_before") + 1).cast("int")
    return numbered.select(*cols, number.alias(name))
