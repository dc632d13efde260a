"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists (name, function); a function takes (spark, docs, data_dir) and returns the documents for
the next stage, with the same columns. The last one returns packed pieces. ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.line_dedup import drop_duplicate_lines
from tillroll.llm.mixing import document_rates, domain_probabilities, fit_domains, mix
from tillroll.llm.near_dup import near_duplicates
from tillroll.llm.packing import pack, token_pieces
from tillroll.llm.sampling import draw_labelled
from tillroll.llm.toxicity import SAMPLE, fit_toxicity, score_toxicity
from tillroll.session import cut_lineage, scratch_dir, written_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier scores 0.5 or more."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where("toxic in (0, 1)")
    scored = score_toxicity(docs, fit_toxicity(draw_labelled(docs, labels, SAMPLE, "toxic")))
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents left without a line."""
    return drop_duplicate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates, and one of equal rows without a word."""
    numbered = written_table(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    # Rows are compared by their number, since several can have one id.
    found = near_duplicates(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    found = cut_lineage(found.select(F.col("doc_id").alias("row_number"), "component_id"))
    ranked = found.join(numbered.select("row_number", "doc_id"), "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")).alias("first")
    stays = ranked.groupBy("component_id").agg(first).select("first.row_number")
    dropped = written_table(found.join(stays, "row_number", "left_anti").select("row_number"), "dropped-rows")
    left = numbered.join(dropped, "row_number", "left_anti").select(docs.columns)
    worded = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^ \t-\r]")
    return left.where(worded).union(left.where(~worded).distinct())


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small language domains; every document stays at least once."""
    texts = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    rates = document_rates(domain_probabilities(texts, fit_domains(texts)), least=1.0)
    return mix(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 2,048 tokens; one row per piece, with a checksum of its ids."""
    pieces = token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("domain mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
