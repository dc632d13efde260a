"""Profiles of the raw extract and of clean sales, each as a small table.

Every profile is a single distributed aggregation over the data (or a read of
its schema). Per-column results are computed as one wide row and turned into
one row per column with ``unpivot``, so a table of any width is scanned once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import exact_mean, exact_part, large_part, round_cents
from tillroll.functions.text import DECIMAL_NUMBER, WHOLE_NUMBER, is_missing_token
from tillroll.operators.ranking import number_rows
from tillroll.session import cut_lineage

VALUE_COLUMNS = ("region", "category", "segment", "ship_mode")
APPROX_COLUMNS = ("region", "category", "segment", "ship_mode", "customer_id", "product_id", "city")


def profile_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def _long_form(wide: DataFrame, names: list[str], value: str, name_col: str = "column") -> DataFrame:
    keyed = wide.select(*[F.col(f"`{k}`").alias(f"c{i}") for i, k in enumerate(names)])
    long = keyed.unpivot([], [f"c{i}" for i in range(len(names))], name_col, value)
    lookup = F.create_map(*[x for i, k in enumerate(names) for x in (F.lit(f"c{i}"), F.lit(k))])
    return long.select(lookup[F.col(name_col)].alias(name_col), value)


def profile_types(df: DataFrame) -> DataFrame:
    """Each column's position, name and the type its values would be read as.

    Text columns are 'bigint' when every value is a whole number fitting 64
    bits, else 'double' when every value is a decimal number, else 'string';
    a column with no values is 'double'.
    """
    fields = df.schema.fields
    checks = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            whole = c.rlike("^" + WHOLE_NUMBER + r"\z") & c.try_cast("bigint").isNotNull()
            number = c.rlike("^" + DECIMAL_NUMBER + r"\z")
            checks += [
                F.coalesce(F.bool_and(F.when(c.isNotNull(), whole)), F.lit(False)).alias(f"w{i}"),
                F.coalesce(F.bool_and(F.when(c.isNotNull(), number)), F.lit(True)).alias(f"d{i}"),
                (F.count(c) > 0).alias(f"n{i}"),
            ]
    flags = df.agg(*checks) if checks else None
    exprs = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.StringType):
            t = (F.when(F.col(f"n{i}") & F.col(f"w{i}"), "bigint")
                 .when(F.col(f"d{i}"), "double").otherwise("string"))
        else:
            t = F.lit(f.dataType.simpleString())
        exprs.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"), t.alias("type")))
    base = flags if flags is not None else df.sparkSession.range(1)
    return base.select(F.explode(F.array(*exprs)).alias("t")).select("t.*")


def profile_null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: nulls plus missing-value tokens in text columns."""
    counts = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | is_missing_token(c) if isinstance(f.dataType, T.StringType) else c.isNull()
        counts.append(F.count_if(missing).alias(f"c{i}"))
    wide = df.agg(*counts)
    lookup = F.create_map(*[x for i, f in enumerate(df.schema.fields) for x in (F.lit(f"c{i}"), F.lit(f.name))])
    long = wide.unpivot([], [f"c{i}" for i in range(len(df.columns))], "key", "missing")
    return long.select(lookup[F.col("key")].alias("column"), F.col("missing").cast("bigint"))


def profile_preview(df: DataFrame, order_by: str = "row_id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` and then every other column, nulls
    first, numbered from 1. Spark keeps only the best ``n`` rows per task."""
    rest = [c for c in df.columns if c != order_by]
    order = [F.col(order_by).asc_nulls_first()] + [F.col(f"`{c}`").asc_nulls_first() for c in rest]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *df.columns)


def counted_by_range(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of ``col`` (v) with their counts (k), dealt out by ranges of values (_part)."""
    v = F.col(col)
    counts = df.filter(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("k"))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(counts.repartitionByRange(ranges, "v").withColumn("_part", F.spark_partition_id()))


def values_at(counts: DataFrame, places: Callable[[int], list[int]]) -> tuple[int, list[Column]]:
    """How many values ``counted_by_range`` counted, and those at some places of their order, as scalar subqueries.

    ``places`` gives the places, from 0, for the number of values; without values there are none. The sizes of the
    ranges tell which of them hold the wanted places, and only these are sorted, each in a task of its own.
    """
    parts = counts.groupBy("_part").agg(F.sum("k").alias("n"), F.min("v").alias("v")).orderBy("v").collect()
    before = dict(zip((p["_part"] for p in parts), accumulate((p.n for p in parts), initial=0), strict=False))
    total = sum(p.n for p in parts)
    if not total:
        return 0, []
    wanted = places(total)
    holders = [p["_part"] for p in parts if any(before[p["_part"]] <= at < before[p["_part"]] + p.n for at in wanted)]
    start = F.create_map(*(F.lit(x) for part in holders for x in (part, before[part])))[F.col("_part")]
    upto = start + F.sum("k").over(Window.partitionBy("_part").orderBy("v"))
    held = counts.filter(F.col("_part").isin(holders)).withColumn("upto", upto)
    found = held.agg(F.array(*(F.min(F.when(F.col("upto") > at, F.col("v"))) for at in wanted)).alias("q")).scalar()
    return total, [found[place] for place in range(len(wanted))]


def exact_quantiles(counts: DataFrame, shares: tuple[float, ...]) -> list[Column]:
    """Exact quantiles, by linear interpolation, of values that ``counted_by_range`` counted; null without values."""
    def ends(total: int) -> list[int]:
        return [end(share * (total - 1)) for share in shares for end in (math.floor, math.ceil)]

    total, found = values_at(counts, ends)
    if not total:
        return [F.lit(None).cast("double") for _ in shares]
    above = [share * (total - 1) % 1 for share in shares]
    return [low if part == 0 else (1 - part) * low + part * high for part, low, high in zip(above, found[::2], found[1::2], strict=True)]


def profile_describe(clean: DataFrame, col: str = "sales") -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation) and
    max, rounded to cents.

    One pass over the lines counts each distinct amount (a distributed
    aggregation with map-side combining) and deals the amounts out by ranges, so no
    task holds them all; everything else comes from those (amount, count) pairs. The
    standard deviation is taken around the mean, so it suffers no cancellation.
    """
    per_value = counted_by_range(clean, col)
    k = F.col("k")
    # Whole cents times a count, exact below LARGE.
    times = F.sum(exact_part("v", "decimal(17,2)") * k.cast("decimal(19,0)")).cast("double")
    total = F.coalesce(times, F.lit(0.0)) + F.coalesce(F.sum(large_part("v") * k), F.lit(0.0))
    mean = per_value.agg(F.try_divide(total, F.sum(k).cast("double")).alias("mean"))
    moments = per_value.agg(
        F.coalesce(F.sum(k), F.lit(0)).alias("count"),
        F.try_divide(total, F.sum(k).cast("double")).alias("mean"),
        F.sum(k * F.pow(F.col("v") - mean.scalar(), 2)).alias("spread"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    variance = F.when(F.col("count") > 1, F.col("spread") / (F.col("count") - 1).cast("double"))
    quartiles = exact_quantiles(per_value, (0.25, 0.5, 0.75))
    return moments.select(
        F.col("count").cast("bigint").alias("count"),
        round_cents("mean").alias("mean"),
        round_cents(F.sqrt(variance)).alias("std"),
        round_cents("min").alias("min"),
        *(round_cents(value).alias(name) for name, value in zip(("p25", "p50", "p75"), quartiles, strict=True)),
        round_cents("max").alias("max"),
    )


def profile_describe_approx(clean: DataFrame, col: str = "sales", accuracy: int = 10000) -> DataFrame:
    """As ``profile_describe`` with approximate quartiles (rank error at most
    n / ``accuracy``), in bounded memory whatever the number of distinct values."""
    v = F.col(col)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return clean.agg(
        F.count(v).alias("count"),
        round_cents(exact_mean(v)).alias("mean"),
        round_cents(F.stddev_samp(v)).alias("std"),
        round_cents(F.min(v)).alias("min"),
        q.alias("q"),
        round_cents(F.max(v)).alias("max"),
    ).select(
        "count", "mean", "std", "min",
        round_cents(F.col("q")[0]).alias("p25"),
        round_cents(F.col("q")[1]).alias("p50"),
        round_cents(F.col("q")[2]).alias("p75"),
        "max",
    )


def _values(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.unpivot([], list(cols), "column", "value").filter(F.col("value").isNotNull())


def profile_distinct_values(clean: DataFrame, cols: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Distinct non-null values of each column, numbered in code-point order."""
    distinct = _values(clean.select(*cols), cols).distinct()
    return number_rows(distinct, ["column"], [F.col("value").asc()], "position")


def profile_first_seen_values(raw: DataFrame, cols: tuple[str, ...] = VALUE_COLUMNS, key: str = "row_id") -> DataFrame:
    """Distinct non-null values of each column with the smallest ``key`` holding them."""
    long = raw.select(key, *cols).unpivot([key], list(cols), "column", "value").filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.min(key).alias("first_row_id"))


def profile_date_range(clean: DataFrame, col: str = "order_date") -> DataFrame:
    """Earliest and latest date and the days between them (no +1)."""
    lo, hi = F.min(col), F.max(col)
    return clean.agg(lo.alias("earliest"), hi.alias("latest"), F.datediff(hi, lo).alias("span_days"))


def approx_distinct_values(clean: DataFrame, cols: tuple[str, ...] = APPROX_COLUMNS, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null values per column, in bounded memory.

    Each column gets a HyperLogLog sketch of 2**``lg_k`` buckets (about
    1.04 / sqrt(2**lg_k) relative standard error: 0.8% by default). Sketches
    are merged across tasks as compact binary buffers, and small counts are
    kept as exact lists of hashes until they outgrow them.
    """
    wide = clean.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(c) for c in cols])
    return _long_form(wide, list(cols), "approx_distinct").select("column", F.col("approx_distinct").cast("bigint"))
