"""Entry points of the text and embedding operators, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import pii, secret_scan
from tillroll.llm.embedding_dedup import near_vectors
from tillroll.llm.filter_audit import failure_counts, order_audit
from tillroll.llm.fingerprints import fingerprint, lexicon, likeness
from tillroll.llm.line_dedup import drop_duplicate_lines
from tillroll.llm.mixing import copies, document_rates, domain_probabilities, fit_domains
from tillroll.llm.near_dup import near_duplicates
from tillroll.llm.packing import pack, token_pieces
from tillroll.llm.pii import find_personal_data, fit_spans
from tillroll.llm.quality import fit_quality, score_quality
from tillroll.llm.sampling import draw_labelled
from tillroll.llm.secret_scan import find_secrets
from tillroll.llm.spans import count_kind, span_text
from tillroll.llm.successors import with_next
from tillroll.llm.toxicity import SAMPLE, fit_toxicity, held_out, score_toxicity
from tillroll.llm.warc_packages import read_packages, with_revisits, write_packages
from tillroll.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by their five-word shingles and mark the one to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece with a checksum of its ids."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    pieces = token_pieces(_table(spark, data_dir, "documents"), ranks)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier that never saw the labels of the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).where("toxic in (0, 1)")
    scored = score_toxicity(docs, fit_toxicity(draw_labelled(docs, labels, SAMPLE, "toxic")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    counts = [count_kind(kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_text("base_spans"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts and a digest of exact patterns, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digest(find_personal_data(docs, fit_spans()), pii.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, tokens and keys in every document: counts and a digest of exact patterns, and all spans."""
    return _span_digest(find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")), secret_scan.KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the form of every document with a scorer trained on weak labels, and mark those to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line of the corpus."""
    return drop_duplicate_lines(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose last third is overwritten by the next document's start.

    The likeness to the edited copy shows how well fingerprints survive edits, that to the next
    document how well they tell texts apart.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = lexicon(docs)
    docs = docs.withColumn("own", fingerprint(F.col("text"), known))
    pairs = with_next(docs.select("doc_id", F.struct("text", "own").alias("value")), "doc_id", "value")
    text, after = F.col("value.text"), F.col("next_value.text")
    changed = F.floor(F.length(text) / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - changed), F.substring(after, F.lit(1), changed))
    pairs = pairs.select(
        "doc_id", F.length(text).cast("bigint").alias("n_chars"), edited.alias("edited"),
        F.col("value.own").alias("own"), F.col("next_value.own").alias("next"),
    )
    prints = pairs.withColumn("changed", fingerprint(F.col("edited"), known))
    return prints.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.transform("own", F.hex), "").alias("fingerprint"),
        F.array_join(F.transform("changed", F.hex), "").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more and mark one vector of each component to keep."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def mixed_document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that small language domains get a larger share of all words."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("domain"))
    rates = document_rates(domain_probabilities(docs, fit_domains(docs)))
    return rates.withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, at each step of every order of applying them."""
    return order_audit(failure_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages as WARC records in ZIP packages, repeated ones as revisits, and describe what reading them back gives."""
    pages = with_revisits(_table(spark, data_dir, "pages"))
    packages = write_packages(pages, scratch_dir(spark, "packages"), "2024-01-01T00:00:00Z")

    def page(name: str) -> F.Column:
        return F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")

    return read_packages(packages, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
