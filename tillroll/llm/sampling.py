"""Samples of bounded size for fits whose data comes to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import written_table

#: Hashes are compared with the wanted share in steps of one in this many.
STEPS = 1 << 40


def draw_texts(docs: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` distinct texts of ``docs`` (text), or all if there are fewer; each is one row.

    Texts are drawn by their hash, so copies come together and are then counted as one; null is an
    empty text. Each of ``columns`` has the commonest value among a text's copies, the largest of equally common ones.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *columns)
    key = F.xxhash64("text")
    # A sketch is small however many texts there are.
    distinct = docs.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(14))).alias("n")).first().n or 0
    drawn = docs.where(F.pmod(key, F.lit(STEPS)) < int(min(1.0, rows / max(1, distinct)) * STEPS))
    if not columns:
        return drawn.distinct()
    counted = drawn.groupBy("text", *columns).count()
    top = F.max(F.struct("count", *columns)).alias("top")
    return counted.groupBy("text").agg(top).select("text", *(F.col(f"top.{x}").alias(x) for x in columns))


def draw_labelled(docs: DataFrame, labels: DataFrame, rows: int, column: str) -> DataFrame:
    """About ``rows`` distinct texts of ``docs`` (doc_id, text) with their value in ``labels`` (doc_id and ``column``).

    The draw is that of ``draw_texts``, made on ids and hashes of texts, so only the drawn texts are moved. Equal texts
    are one by their 64-bit hash. Texts without a value are left out.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = docs.withColumn("key", F.xxhash64("text"))
    labelled = keyed.select("doc_id", "key").join(labels.select("doc_id", column).dropna(), "doc_id")
    labelled = written_table(labelled, "labelled")
    distinct = labelled.agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", F.lit(14))).alias("n")).first().n or 0
    drawn = labelled.where(F.pmod("key", F.lit(STEPS)) < int(min(1.0, rows / max(1, distinct)) * STEPS))
    counted = drawn.groupBy("key", column).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    top = counted.groupBy("key").agg(F.max(F.struct("n", column)).alias("top"), F.min("doc_id").alias("doc_id"))
    chosen = written_table(top.select("doc_id", "key", F.col(f"top.{column}").alias(column)), "drawn")
    # About ``rows`` ids, whatever the size of the corpus.
    return keyed.join(F.broadcast(chosen), ["doc_id", "key"]).select("text", column)
