"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is the set of its distinct word shingles, and its signature the smallest value
of the set under each of many hash functions. Two sets agree in a coordinate as often as
they share members, so similar documents agree in at least ``MATCHES`` of ``COORDINATES``.
The documents are posted under their coordinate-value pairs. Lists are merged by prefix and
skip: of each signature only the COORDINATES - MATCHES + 1 rarest pairs are posted, since two
signatures with enough matches must meet in one of those; the frequent rest is never merged.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.candidates import group_components
from tillroll.llm.shingles import mix, shingle_sets
from tillroll.session import cut_lineage, written_table

COORDINATES = 40
#: A pair at 75 % similarity agrees in 30 coordinates on average and in fewer than 20 once in 5,000 times.
MATCHES = 20
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_TERMS = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def signatures(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest hash of each set under every function, tagged with the coordinate in the low six bits."""
    out = np.empty((len(starts), COORDINATES), np.uint64)
    for place in range(COORDINATES):
        lowest = np.minimum.reduceat(members * _FACTORS[place] + _TERMS[place], starts)
        out[:, place] = (lowest & ~np.uint64(63)) | np.uint64(place)
    return out


def document_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for sizes, members in shingle_sets(texts, words):
        yield from np.split(members, np.cumsum(sizes)[:-1])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each document of ``docs`` (doc_id, text).

    Documents whose shingle sets have a Jaccard similarity of percent / 100 or more are
    linked; ``component_id`` is the smallest id reachable by links and ``kept`` marks that
    document. A text with fewer words than a shingle is one shingle; an empty or null text has
    none and is linked with nothing. Rows that repeat an id count once; if their texts
    differ, the one with the smallest set hash stands for the id. A row without an id is linked
    with nothing, has no component and is kept. Other columns are ignored.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sizes, members in shingle_sets(batch["text"], words):
                full = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[full]
                keys = np.zeros((len(sizes), 2), np.uint64)
                tokens = np.zeros((len(full), COORDINATES), np.uint64)
                if len(full):
                    keys[full, 0] = np.add.reduceat(mix(members), starts)
                    keys[full, 1] = np.add.reduceat(mix(members ^ np.uint64(0x5DEECE66D)), starts)
                    tokens = signatures(members, starts)
                lists = np.zeros(len(sizes) + 1, np.int32)
                lists[1:] = np.cumsum(sizes > 0) * COORDINATES
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][row : row + len(sizes)],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "key_a": pa.array(keys[:, 0].view(np.int64)),
                    "key_b": pa.array(keys[:, 1].view(np.int64)),
                    "tokens": pa.ListArray.from_arrays(pa.array(lists), pa.array(tokens.ravel().view(np.int64))),
                })
                row += len(sizes)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sizes, members in shingle_sets(batch["text"], words):
                keys = np.zeros(len(sizes), np.uint64)
                if len(members):
                    keys[sizes > 0] = np.add.reduceat(mix(members), (np.cumsum(sizes) - sizes)[sizes > 0])
                yield pa.record_batch({
                    "id": batch["doc_id"][row : row + len(sizes)],
                    "key_a": pa.array(keys.view(np.int64)),
                    "text": batch["text"][row : row + len(sizes)],
                })
                row += len(sizes)

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(docs.mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, tokens array<bigint>"
    ))
    sketches = sketches.withColumn("row", F.monotonically_increasing_id())
    one = sketches.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("key_a", "key_b", "n_shingles", "row")).alias("s")
    ).select("doc_id", "s.*")
    # Equal sets are one class, which its smallest id stands for.
    classes = one.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min(F.struct("doc_id", "row")).alias("s"))
    classes = classes.select("key_a", "key_b", F.col("s.doc_id").alias("class_id"), "s.row")
    posted = cut_lineage(sketches.join(classes, "row", "left_semi").select("doc_id", "tokens"))
    groups = cut_lineage(_candidate_groups(posted))

    wanted = written_table(groups.select("leader").union(groups.select("member")).distinct().toDF("doc_id"), "candidates")
    texts = docs.join(wanted, "doc_id", "left_semi").mapInArrow(keyed, "id bigint, key_a bigint, text string")
    texts = cut_lineage(texts.groupBy("id").agg(F.min_by("text", "key_a").alias("text")))
    found = group_components(groups, texts, percent, partial(document_sets, words=words))

    classes = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
    classes = classes.select("key_a", "key_b", F.coalesce("component", "class_id").alias("component_id"))
    out = one.join(classes, ["key_a", "key_b"], "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = sketches.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("bigint"))
    return out.union(nameless).withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))


def _candidate_groups(posted: DataFrame) -> DataFrame:
    """Distinct (leader, member, close) of the merged lists.

    A list's leader has the most common signature; ``close`` marks members that collide with
    it in enough coordinates to be compared with it.
    """
    postings = posted.select("doc_id", F.explode("tokens").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = postings.join(shared, "token").groupBy("doc_id").agg(
        F.sum("n").alias("weight"), F.sort_array(F.collect_list(F.struct("n", "token"))).alias("found")
    )
    # Pairs that no other document has come first in the order and need no list.
    rare = F.expr(f"greatest(0, size(found) - {MATCHES - 1})")
    lists = shared.select("doc_id", "weight", F.explode(F.slice("found", F.lit(1), rare)).alias("at"))
    lists = cut_lineage(lists.select("doc_id", "weight", F.col("at.token").alias("token")))
    leaders = lists.groupBy("token").agg(F.max(F.struct("weight", "doc_id")).alias("top"), F.count("*").alias("n"))
    leaders = leaders.where("n > 1").select("token", F.col("top.doc_id").alias("leader"))
    groups = lists.join(leaders, "token").where("leader <> doc_id")
    groups = groups.select("leader", F.col("doc_id").alias("member")).distinct()
    groups = groups.join(posted.toDF("member", "tokens"), "member")
    groups = groups.join(posted.toDF("leader", "leader_tokens"), "leader")
    collisions = F.size(F.array_intersect("tokens", "leader_tokens"))
    return groups.select("leader", "member", (collisions >= MATCHES).alias("close"))
