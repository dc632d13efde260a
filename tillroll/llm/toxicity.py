"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

An n-gram's ratio says how much more often labelled toxic texts hold it than others. The
classifier is a logistic regression on the n-grams a text holds, each valued by its ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import draw_texts
from tillroll.llm.shingles import text_chunks
from tillroll.session import cut_lineage

ORDERS = (4, 5, 6)
#: Bits of a hashed n-gram.
BITS = 22
#: Texts that a fit reads at most, about.
SAMPLE = 8_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram (zero for most) and the intercept."""

    weights: np.ndarray
    intercept: float


def held_grams(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Return (text number, hashed n-gram) for the distinct n-grams of each text in a run of texts.

    N-grams are of bytes with A to Z lower-cased, and never reach into the next text. With
    ``wanted``, a table of truth by hashed n-gram, only those are returned.
    """
    codes, packed, pairs = _LOWER[data], np.zeros(len(data), np.uint64), []
    for order in range(1, max(ORDERS) + 1):
        size = max(0, len(data) - order + 1)
        packed = (packed[:size] << np.uint64(8)) | codes[order - 1 :]
        if order in ORDERS:
            gram = ((packed + np.uint64(order << 56)) * _FACTOR) >> np.uint64(64 - BITS)
            start = np.arange(size) if wanted is None else np.flatnonzero(wanted[gram])
            owner = np.searchsorted(offsets, start, "right") - 1
            inside = start + order <= offsets[owner + 1]
            pairs.append((owner[inside] << BITS) | gram[start[inside]].astype(np.int64))
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def fit_toxicity(labelled: DataFrame, rows: int = SAMPLE, smoothing: float = 1.0, penalty: float = 1e-4,
                 least: int = 4, passes: int = 1_000) -> ToxicityModel:
    """Fit on ``labelled`` (text, toxic 0/1): at most about ``rows`` texts, drawn by a hash of the text.

    This bounds what the fit reads to a fixed number of texts. Copies of a text count once, with their
    commonest label, so that no copied text outweighs the others. N-grams that fewer than ``least``
    texts hold get no weight. Rows without a label are ignored; with no label of one kind every
    text scores the share of toxic labels.
    """
    labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = cut_lineage(draw_texts(labelled, rows, "toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for row, data, offsets in text_chunks(batch["text"]):
                owner, gram = held_grams(data, offsets)
                found, held = np.unique(gram * 2 + toxic[row + owner], return_counts=True)
                yield pa.record_batch({
                    "gram": pa.array((found >> 1).astype(np.int32)), "other": held * (1 - (found & 1)), "toxic": held * (found & 1),
                })

    total = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    weights = np.zeros(1 << BITS, np.float32)
    if not total.n or total.t in (0, total.n):
        share = 0.5 if not total.n else total.t / total.n
        return ToxicityModel(weights, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    counts = sample.mapInArrow(count, "gram int, other bigint, toxic bigint").groupBy("gram").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    ).where(F.col("other") + F.col("toxic") >= least)
    ratio = F.log((F.col("toxic") + smoothing) / (total.t + smoothing)) - F.log(
        (F.col("other") + smoothing) / (total.n - total.t + smoothing)
    )
    # Positive ratios mark toxic wording; what else a text holds says nothing against it.
    strong = counts.select("gram", ratio.alias("ratio")).where("ratio > 1")
    strong = strong.orderBy(F.desc("ratio"), "gram").limit(FEATURES).toPandas()
    ratios = np.zeros(1 << BITS, np.float32)
    ratios[strong["gram"]] = strong["ratio"]
    wanted = ratios > 0

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                owner, gram = held_grams(data, offsets, wanted)
                bounds = pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32())
                yield pa.record_batch({
                    "toxic": batch["toxic"][row : row + len(offsets) - 1],
                    "grams": pa.ListArray.from_arrays(bounds, pa.array(gram.astype(np.int32))),
                })

    texts = sample.mapInArrow(chosen, "toxic int, grams array<int>").toPandas()
    slope, intercept = _logistic(texts["grams"].tolist(), texts["toxic"].to_numpy(float), ratios, penalty, passes)
    return ToxicityModel((slope * ratios).astype(np.float32), intercept)


#: N-grams that can carry weight.
FEATURES = 4096


def _logistic(held: list, toxic: np.ndarray, ratio: np.ndarray, penalty: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights of the scaled n-grams by gradient descent with momentum on the logistic loss."""
    used, column = np.unique(np.concatenate([np.asarray(x, np.int64) for x in held]), return_inverse=True)
    owner = np.repeat(np.arange(len(held)), [len(x) for x in held])
    value = ratio[used][column]
    weight, bias, speed, drift = np.zeros(len(used)), float(np.log(toxic.mean() / (1 - toxic.mean()))), np.zeros(len(used)), 0.0
    squares = np.bincount(owner, value**2, len(held))
    step = 4.0 / (np.percentile(squares, 99) + 1)
    for _ in range(passes):
        score = np.bincount(owner, weight[column] * value, len(held)) + bias
        wrong = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        slope = np.bincount(column, wrong[owner] * value, len(used)) / len(held) + penalty * weight
        speed, drift = 0.9 * speed - step * slope, 0.9 * drift - step * wrong.mean()
        weight, bias = weight + speed, bias + drift
    out = np.zeros(len(ratio))
    out[used] = weight
    return out, bias


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to ``docs``: how likely the text is to be labelled toxic.

    The whole text counts, each n-gram once. An empty or null text gets the intercept's score.
    Other columns are kept; one named toxicity is replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        weights, out = broadcast.value.weights, []
        wanted = weights != 0
        for _, data, offsets in text_chunks(texts):
            owner, gram = held_grams(data, offsets, wanted)
            sums = np.bincount(owner, weights[gram], len(offsets) - 1)
            out.append(1 / (1 + np.exp(-np.clip(sums + broadcast.value.intercept, -700, 700))))
        return np.concatenate(out) if out else np.zeros(0)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts), pa.float64())

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("string")))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is in the fold that labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
