"""Fuzzy line deduplication: of lines that are nearly the same anywhere in a corpus, one stays.

Lines are sets of character shingles. Signatures with one value per bin of a single hash put
similar lines into a common band; the similarity of their full sets decides, and one line of
each component of links is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.candidates import group_components
from tillroll.llm.shingles import mix, text_chunks
from tillroll.session import cut_lineage, written_table

#: Bytes of a shingle.
SHINGLE = 8
#: At a similarity of 0.8, 987 of 1,000 pairs share a band. Fewer rows of a band make up for fewer bands.
BANDS, ROWS = 6, 3
_BINS = BANDS * ROWS
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of every shingle; a line shorter than one is a shingle of its own."""
    padded = np.concatenate([data, np.zeros(SHINGLE, np.uint8)])
    # One 64-bit number from every byte on.
    packed = np.ndarray(len(data), np.uint64, padded, strides=(1,))
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(1, sizes - SHINGLE + 1), 0)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(sizes)), counts)
    packed = packed[np.arange(len(owner)) + np.repeat(offsets[:-1] - first, counts)]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    packed[first[short]] &= (np.uint64(1) << (sizes[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
    return owner, mix(packed)


def band_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed bands of each line of a run. Empty bins take the value of the next full one, set apart by the distance."""
    owner, hashes = _shingles(data, offsets)
    lowest = np.full((len(offsets) - 1) * _BINS, _NONE)
    np.minimum.at(lowest, owner * _BINS + (hashes % np.uint64(_BINS)).astype(np.int64), hashes)
    lowest = lowest.reshape(-1, _BINS)
    full, filled = lowest != _NONE, lowest.copy()
    for distance in range(1, _BINS):
        empty = filled == _NONE
        if not empty.any():
            break
        nearest = empty & np.roll(full, -distance, axis=1)
        filled[nearest] = mix(np.roll(lowest, -distance, axis=1)[nearest] + np.uint64(distance))
    keys = np.zeros((len(filled), BANDS), np.uint64)
    for band in range(BANDS):
        keys[:, band] = band + 1
        for row in range(ROWS):
            keys[:, band] = mix(keys[:, band] * _FACTOR + filled[:, band * ROWS + row])
    return keys


def line_sets(lines: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each line."""
    for _, data, offsets in text_chunks(lines):
        owner, hashes = _shingles(data, offsets)
        bounds = np.searchsorted(owner, np.arange(len(offsets))).tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            hashes[start:end].sort()
        keep = np.ones(len(hashes), bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield from np.split(hashes[keep], np.searchsorted(owner[keep], np.arange(1, len(offsets) - 1)))


def _text_id(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", "text_id", F.posexplode(F.split("text", "\n")).alias("line_number", "line"))
    return lines.where("trim(line) <> ''").withColumn("line_id", F.xxhash64("line"))


def duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return (doc_id, text_id, line_number) of the lines to drop from ``docs`` (doc_id, text).

    ``text_id`` is the 64-bit hash of the whole text, by which rows that share an id are told apart.

    Lines whose shingle sets have a Jaccard similarity of percent / 100 or more are linked. The
    line that stays is the component's first by doc_id, then by text_id and line number. Blank lines are left alone,
    and so are rows without an id. Equal lines are one by their 64-bit hash.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, offsets in text_chunks(batch["line"]):
                keys, end = band_keys(data, offsets), row + len(offsets) - 1
                columns = batch.drop_columns(["line"]).slice(row, end - row).columns
                names = [x for x in batch.schema.names if x != "line"]
                columns += [pa.array(keys[:, band].view(np.int64)) for band in range(BANDS)]
                yield pa.RecordBatch.from_arrays(columns, [*names, *(f"band_{band}" for band in range(BANDS))])
                row = end

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _text_id(F.col("text")).alias("text_id"), "text")
    docs = docs.where("doc_id is not null")
    columns = [f"band_{band}" for band in range(BANDS)]
    found = _lines(docs).select("doc_id", "text_id", "line_number", "line_id", "line").mapInArrow(
        bands, f"doc_id bigint, text_id bigint, line_number int, line_id bigint, {', '.join(f'{x} bigint' for x in columns)}"
    )
    place = F.struct("doc_id", "text_id", "line_number")
    distinct = cut_lineage(found.groupBy("line_id").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), *(F.first(x).alias(x) for x in columns)
    ))
    # Most bands belong to one line only. Bare bands are counted first, so that only shared ones are posted with their lines.
    band = F.explode(F.array(*columns)).alias("band")
    shared = written_table(distinct.select(band).groupBy("band").count().where("count > 1").select("band"), "bands")
    posted = cut_lineage(distinct.select("line_id", "copies", band).join(shared, "band"))
    # The most repeated line of a band leads it.
    leaders = posted.groupBy("band").agg(F.max(F.struct("copies", "line_id")).alias("top")).select("band", F.col("top.line_id").alias("leader"))
    groups = posted.join(leaders, "band").where("leader <> line_id")
    # Similar lines share several bands; the others are still compared where their group stays apart.
    groups = groups.groupBy("leader", F.col("line_id").alias("member")).agg((F.count("*") > 1).alias("close"))
    groups = cut_lineage(groups)

    wanted = groups.select("leader").union(groups.select("member")).distinct().toDF("line_id")
    wanted = written_table(distinct.join(wanted, "line_id").select("first.*"), "candidates")
    texts = _lines(docs).join(wanted, ["doc_id", "text_id", "line_number"], "left_semi")
    texts = cut_lineage(texts.groupBy(F.col("line_id").alias("id")).agg(F.first("line").alias("text")))
    linked = group_components(groups, texts, percent, line_sets).withColumnRenamed("node", "line_id")

    ranked = distinct.select("line_id", "first", "copies").join(linked, "line_id", "left")
    ranked = ranked.withColumn("component", F.coalesce("component", "line_id"))
    stays = ranked.groupBy("component").agg(F.min("first").alias("stays"), F.sum("copies").alias("copies")).where("copies > 1")
    repeated = written_table(ranked.drop("copies").join(stays, "component").select("line_id", "stays"), "repeated")
    lines = _lines(docs).select("doc_id", "text_id", "line_number", "line_id").join(repeated, "line_id")
    return lines.where(place != F.col("stays")).select("doc_id", "text_id", "line_number")


def _one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` (row, doc_id, text_id) with one row for each id and text that has a line."""
    lined = F.col("doc_id").isNotNull() & F.coalesce(F.col("row.text").cast("string").rlike("[^ \n]"), F.lit(False))
    key = ["doc_id", "text_id"]
    repeated = written_table(docs.where(lined).groupBy(*key).count().where("count > 1").select(*key), "repeated-rows")
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, key, "left_anti").unionByName(docs.join(repeated, key, "left_semi").dropDuplicates(key))


def drop_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return ``docs`` without the lines that repeat earlier ones, and without texts left with no line.

    Texts that had no line to begin with stay as they are. If there is a column n_chars it is counted anew.
    Of rows that repeat an id and its text, all lines repeat those of one of them, so that one stays. Rows that share
    an id but not the text are texts of their own. All columns come back under their names.
    """
    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("row"))
    text = F.col("row.text").cast("string")
    rows = rows.select("row", F.col("row.doc_id").cast("bigint").alias("doc_id"), _text_id(text).alias("text_id"))
    dropped = duplicate_lines(docs.select("doc_id", F.col("text").cast("string").alias("text")), percent)
    dropped = written_table(dropped.distinct().groupBy("doc_id", "text_id").agg(F.collect_list("line_number").alias("dropped")), "dropped-lines")

    @F.arrow_udf("string")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        # Texts that lose nothing are not repeated here.
        out = []
        for text, numbers in zip(texts, dropped, strict=True):
            left = ""
            if numbers.is_valid:
                gone = set(numbers.as_py())
                left = "\n".join(line for number, line in enumerate(text.as_py().split("\n")) if number not in gone)
                left = left if left.strip() else None
            out.append(left)
        return pa.array(out, pa.string())

    # Spark would run a deterministic function once for the column and once more for the filter, in workers of their own.
    left = without.asNondeterministic()(F.when(F.col("dropped").isNotNull(), text), "dropped")
    out = _one_of_each(rows).join(dropped, ["doc_id", "text_id"], "left").withColumn("left", left).where("left is not null")
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("bigint")}
    own = [(name, F.col(f"row.`{name}`")) for name in docs.columns]
    return out.select(*(F.when(F.col("dropped").isNull(), x).otherwise(changed.get(name, x)).alias(name) for name, x in own))
