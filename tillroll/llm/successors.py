"""The next row of every row in the order of an id, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return key, value, next_key and next_value: the following row by descending ``key``, after the last the first.

    Rows are dealt into ranges of the key of about equal size, in which a window finds the next
    row; only the last row of each range looks for its successor elsewhere. Of rows that
    repeat a key one stays, rows without a key are left out, and a lone row follows itself.
    """
    rows = rows.select(key, value).where(F.col(key).isNotNull())
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [x / parts for x in range(1, parts)] or [0.5]
    cuts = sorted(set(rows.agg(F.percentile_approx(key, shares, 10_000)).first()[0] or []))
    # Where the key would stand among the cuts.
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(key))) if cuts else F.lit(0)
    ends = rows.groupBy(number.alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    ends.sort(key=lambda x: -x.part)
    links = [(end.low, ends[(place + 1) % len(ends)].high) for place, end in enumerate(ends)]

    order = Window.partitionBy("part").orderBy(F.desc(key), F.xxhash64(value))
    dealt = rows.withColumn("part", number).withColumn("before", F.lag(key).over(order))
    dealt = dealt.where(F.col("before").isNull() | (F.col("before") != F.col(key)))
    dealt = dealt.select(key, value, F.lead(key).over(order).alias("next_key"), F.lead(value).over(order).alias("next_value"))

    def picked(keys: list[int]) -> DataFrame:
        few = rows.where(F.col(key).isin(keys))
        return few.groupBy(key).agg(F.min_by(value, F.xxhash64(value)).alias(value))

    kind = rows.schema[key].dataType.simpleString()
    joined = rows.sparkSession.createDataFrame(links, f"`{key}` {kind}, next_key {kind}")
    last = picked([low for low, _ in links]).join(joined, key)
    last = last.join(picked([high for _, high in links]).toDF("next_key", "next_value"), "next_key")
    return dealt.where("next_key is not null").union(last.select(key, value, "next_key", "next_value"))
