"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Words are compared through k-d trees over their letter counts, one for each length. The upper part
of a tree, fitted on a sample, deals the words out to tasks by their letters; a word is
also sent to the other boxes that one edit can reach, and each task searches its own box.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.letter_tree import LetterTree, letter_counts, letters, near_pairs
from tillroll.session import written_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of one length that share a box, about.
BOX = 2_000
#: Longer words are few, so those of one length share one box.
LONGEST = 100


def letter_runs(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """Return (doc_id, run) for every maximal run of Latin letters in ``docs`` (doc_id, text), with A to Z lower-cased.

    Letters are A to Z, a to z and U+00C0 to U+00FF. Shorter runs are left out. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least_length},}})"), 1)
    runs = docs.select("doc_id", F.explode(runs).alias("run"))
    return runs.withColumn("run", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", _UPPER, _UPPER.lower())).otherwise(F.col("run")))


def group_spellings(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, sample: int = 50_000) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each distinct word of ``words`` (word, a row for each occurrence).

    Words need ``least_length`` code points and ``least_count`` occurrences (n). Two are near if they differ by one
    inserted, deleted or replaced code point; n_near counts a word's near ones. Its form is the most frequent of them (of
    equals, the first in code-point order) if that occurs at least ``ratio`` times as often as the word, and null otherwise.
    The root is where forms of forms end, for most words the word itself. Null words are ignored.

    ``sample`` bounds the words on which the trees are fitted. It decides only how evenly words are dealt out:
    every word is compared with all others that can be near.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = written_table(counted.where(F.col("n") >= least_count), "words")
    near = _near_words(counted, sample).groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    form_n = -F.col("best.order")
    near = near.select("word", "n_near", F.when(form_n >= ratio * F.col("best.n"), F.col("best")).alias("best"))
    near = near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    found = written_table(counted.join(near, "word", "left"), "near-words")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow (word, root) to the end. Counts grow along the way, so there are no circles, and every pass doubles the steps."""
    links = written_table(links, "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written_table(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            return links


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(x) for x in words], np.int64)
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def _near_words(counted: DataFrame, sample: int) -> DataFrame:
    """For each word and box with near words: how many there are (near), and the best as (order, form, n), the least being best."""
    total = counted.count()
    share = min(1.0, sample / max(1, total))
    steps = 1 << 40
    drawn = counted.where(F.length("word") <= LONGEST).where(F.pmod(F.xxhash64("word"), F.lit(steps)) < int(share * steps))
    drawn = drawn.select("word").toPandas()["word"].tolist()
    trees = {
        length: LetterTree.fit(letter_counts(letters([drawn[row] for row in rows])), max(1, int(BOX * share)))
        for length, rows in _by_length(drawn)
    }
    trees = counted.sparkSession.sparkContext.broadcast(trees)
    whole = LetterTree.fit(np.zeros((0, 1)), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for length, rows in _by_length(words):
                counts = letter_counts(letters([words[row] for row in rows]))
                own = np.zeros(len(rows), np.int64)
                for node, found in trees.value.get(length, whole).reach(counts, 0, 0):
                    own[found] = node
                for change in (-1, 0, 1):
                    for node, found in trees.value.get(length + change, whole).reach(counts, int(change >= 0), int(change <= 0)):
                        yield pa.record_batch({
                            "length": pa.array(np.full(len(found), length + change)), "box": pa.array(np.full(len(found), node)),
                            "word": batch["word"].take(pa.array(rows[found])), "n": batch["n"].take(pa.array(rows[found])),
                            "inside": pa.array((own[found] == node) & (change == 0)),
                        })

    def search(table: pa.Table) -> pa.Table:
        # In this order, the first of several near words is the best one.
        table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
        words, n, inside = table["word"].to_pylist(), table["n"].to_numpy(), table["inside"].to_numpy()
        near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        held = np.flatnonzero(inside)
        if len(held):
            points = letters([words[row] for row in held])
            for _, rows in _by_length(words):
                for query, point in near_pairs(letters([words[row] for row in rows]), points):
                    np.add.at(near, rows[query], 1)
                    np.minimum.at(best, rows[query], held[point])
        found = np.flatnonzero(near)
        first = best[found]
        best_of = pa.StructArray.from_arrays(
            [pa.array(-n[first]), pa.array([words[row] for row in first], pa.string()), pa.array(n[found])], ["order", "form", "n"]
        )
        return pa.table({"word": pa.array([words[row] for row in found], pa.string()), "near": pa.array(near[found]), "best": best_of})

    boxes = counted.mapInArrow(deal, "length bigint, box bigint, word string, n bigint, inside boolean")
    return boxes.groupBy("length", "box").applyInArrow(search, "word string, near bigint, best struct<order: bigint, form: string, n: bigint>")
