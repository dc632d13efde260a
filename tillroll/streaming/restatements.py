"""How reported revenue moves as late lines, corrections and deletions arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import partial_sums, round_cents
from tillroll.streaming.upsert import VERSION


def _total(exact: Column, large: Column) -> Column:
    return exact.cast("double") + large


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """Lines and revenue of every order date at the end of each UTC day of arrival that changed them.

    ``lines`` holds the distinct valid messages. At the end of a day the newest version of a line that has arrived by
    then counts, so an older change that arrives late moves nothing, and a line corrected to another date moves both.
    Messages are reduced to the newest of each line and day first; after that a line has at most one row a day, and
    only the differences from day to day are added up.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int")).alias("as_of")
    kept = F.col("op") == "upsert"
    change = F.struct(*VERSION, F.when(kept, F.col("order_date")).alias("order_date"), F.when(kept, round_cents("sales")).alias("sales"))
    daily = lines.groupBy("row_id", day).agg(F.max(change).alias("newest"))
    by_line = Window.partitionBy("row_id").orderBy("as_of")
    states = daily.withColumn("now", F.max("newest").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.withColumn("before", F.lag("now").over(by_line)).filter(~F.col("now").eqNullSafe(F.col("before")))

    def move(state: str, sign: int) -> Column:
        return F.struct(F.col(f"{state}.order_date").alias("order_date"), F.lit(sign).alias("n"), (sign * F.col(f"{state}.sales")).alias("sales"))

    moves = states.select("as_of", F.explode(F.array(move("now", 1), move("before", -1))).alias("move")).select("as_of", "move.*")
    changes = moves.filter(F.col("order_date").isNotNull()).groupBy("order_date", "as_of").agg(F.sum("n").alias("n"), *partial_sums("sales"))
    changes = changes.fillna(0.0, ["large"]).withColumn("exact", F.coalesce("exact", F.lit(0).cast("decimal(38,2)")))
    changes = changes.filter((F.col("n") != 0) | (F.col("exact") != 0) | (F.col("large") != 0))
    upto = Window.partitionBy("order_date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "order_date", "as_of", F.sum("n").over(upto).alias("lines"),
        _total(F.sum("exact").over(upto), F.sum("large").over(upto)).alias("revenue"),
        _total(F.col("exact"), F.col("large")).alias("revenue_change"))
