"""How text filters interact: what each removes at every place of every order of applying them.

What a filter removes depends on those before it. The documents are reduced once to the number
of them that fail each set of filters; all orders follow from these few numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_transducer import text_measures

#: Too few words, too few distinct ones, too many capitals, symbols, and copies of an earlier text.
FILTERS = "ABCDE"
_LAST_ID = 2**63 - 1


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the documents of each part that fail each set of ``FILTERS``.

    ``docs``: doc_id, source (the part) and text; ``labels``: doc_id, quality and toxic. Other columns are
    ignored. Returns part, fails (bit i stands for filter i), docs, good and toxic, the last two being
    the documents labelled with quality 1 and with toxic 1.

    A document fails A with under 50 words, B if under 65 % of its words are distinct, C if over
    5 % of its code points are capitals A to Z, D with any of ``#$%&*|`` and E if a document with a
    smaller id has the same text, in any part. A null text is empty and a null source an empty
    one. Rows that repeat an id and its text are not copies of each other unless they share their part
    and labels; then all but one are. Rows without an id come after all others.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    docs = docs.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), text_measures("text").alias("m"))
    conditions = [
        F.col("m.words") < 50,
        100 * F.col("m.distinct_words") < 65 * F.col("m.words"),
        100 * F.col("m.capitals") > 5 * F.col("m.code_points"),
        F.col("m.symbols") > 0,
    ]
    fails = sum((F.when(x, 1 << place).otherwise(0) for place, x in enumerate(conditions)), F.lit(0))
    labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    docs = docs.select("doc_id", "part", "digest", fails.alias("fails")).join(labels, "doc_id", "left")
    docs = docs.select(
        F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "part", "digest", "fails",
        *(F.coalesce(x, F.lit(False)).alias(x) for x in ("good", "toxic")),
    )
    # Copies are added up before they meet, so a text that many documents share is a few rows here.
    alike = docs.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    original = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("int")
    alike = alike.withColumn("original", original)
    copies = F.struct((F.col("fails") + (1 << 4)).alias("fails"), (F.col("n") - F.col("original")).alias("n"))
    rows = alike.select(
        "part", "good", "toxic", F.explode(F.array(F.struct("fails", F.col("original").cast("bigint").alias("n")), copies)).alias("x")
    )
    n = F.col("x.n")
    return rows.where(n > 0).groupBy("part", F.col("x.fails").alias("fails")).agg(
        F.sum(n).alias("docs"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"),
    )


def order_audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every place of every order, per part.

    ``counts`` is as ``failure_counts`` returns it, with one letter of ``filters`` for each bit of ``fails``.
    Returns part, filter_order, step (from 1) and of the documents of the part: kept after the step, removed by
    it, redundant (failing its filter but removed before), unique_fails (failing its filter only), good_lost and
    toxic_lost (removed by it and labelled so), and shapley, what the filter removes summed over all orders.
    No documents: no rows.
    """
    orders = F.array(*(F.lit("".join(x)) for x in permutations(filters)))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("found"))
    steps = parts.select("*", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))

    def bits(chosen: Callable[[Column], Column]) -> Column:
        places = ((1 << bit, F.instr("filter_order", F.lit(name))) for bit, name in enumerate(filters))
        return sum((F.when(chosen(place), value).otherwise(0) for value, place in places), F.lit(0))

    steps = steps.select("*", bits(lambda x: x < F.col("step")).alias("before"), bits(lambda x: x == F.col("step")).alias("own"))
    before, own = F.col("before"), F.col("own")

    def total(what: str | Callable[[Column], Column], chosen: Callable[[Column], Column]) -> Column:
        value = what if callable(what) else lambda x: x[what]
        return F.aggregate(F.filter("found", lambda x: chosen(x["fails"])), F.lit(0).cast("bigint"), lambda sum_, x: sum_ + value(x))

    def removed(fails: Column) -> Column:
        return (fails.bitwiseAND(own) != 0) & (fails.bitwiseAND(before) == 0)

    # Each of the filters that a document fails comes first in an equal share of the orders.
    def in_all_orders(entry: Column) -> Column:
        shares = {failed: factorial(len(filters)) // failed for failed in range(1, len(filters) + 1)}
        lookup = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        return entry["docs"] * lookup[F.bit_count(entry["fails"])]

    return steps.select(
        "part", "filter_order", "step",
        total("docs", lambda x: x.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        total("docs", removed).alias("removed"),
        total("docs", lambda x: (x.bitwiseAND(own) != 0) & (x.bitwiseAND(before) != 0)).alias("redundant"),
        total("docs", lambda x: x == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        total(in_all_orders, lambda x: x.bitwiseAND(own) != 0).alias("shapley"),
    )
