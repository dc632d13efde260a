"""Text quality from weak labels.

Simple rules on a text's form each vote good, bad or nothing. Expectation-maximisation finds how
accurate each rule is from where the rules agree and differ over all texts, without true
labels. The resulting label probabilities train a linear scorer on hashed character shapes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import draw_texts
from tillroll.llm.shingles import mix, text_chunks, word_hashes

#: Hashed shape features of a text.
BUCKETS = 1024
#: Shape of each byte: letters by case, digits and white space stand for their kind, other bytes for themselves.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[97:123], _SHAPE[128:] = 97, 97
_SHAPE[65:91], _SHAPE[48:58] = 65, 48
_SHAPE[9:14] = 32
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
#: Each rule: the measure, at most this is good, at least this is bad; a text in between gets no vote.
RULES = (
    ("upper", 0.15, 0.40),
    ("symbol", 0.01, 0.05),
    ("repeat", 0.10, 0.25),
    ("exclaimed", 0.01, 0.04),
    ("barred", 0.005, 0.03),
)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the shape features, the intercept and the rules' estimated accuracies."""

    weights: np.ndarray
    intercept: float
    accuracy: dict[str, float]


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of a run of texts, one column per rule; an empty text has zeros."""

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(1, np.diff(offsets))

    words, first = word_hashes(data, offsets)
    again = np.concatenate([[0], np.cumsum(words == np.roll(words, 1))])
    repeats = (again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(1, np.diff(first))
    shape = _SHAPE[data]
    return np.column_stack([
        share(shape == 65), share(_SYMBOL[data]), repeats, share(data == 33), share(data == 124)
    ])


def shape_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed shape trigrams, and how often a word repeats the one before."""
    shape, texts = _SHAPE[data], len(offsets) - 1
    size = max(0, len(data) - 2)
    packed = (shape[:size] << np.uint64(16)) | (shape[1 : size + 1] << np.uint64(8)) | shape[2:]
    # The last bucket is for repeated words.
    bucket = (mix(packed) % np.uint64(BUCKETS - 1)).astype(np.int64)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    inside = owner[:size] == owner[2:] if size else np.zeros(0, bool)
    counts = np.bincount(owner[:size][inside] * BUCKETS + bucket[inside], minlength=texts * BUCKETS)
    counts = counts.reshape(texts, BUCKETS).astype(np.float32) / np.maximum(1, np.diff(offsets))[:, None]
    counts[:, -1] = measures(data, offsets)[:, 2]
    return np.sqrt(counts).astype(np.float32)


def votes(measured: np.ndarray) -> np.ndarray:
    """One number per text: the rules' votes as digits, 0 none, 1 good, 2 bad."""
    code = np.zeros(len(measured), np.int64)
    for place, (_, good, bad) in enumerate(RULES):
        code = code * 3 + np.where(measured[:, place] >= bad, 2, np.where(measured[:, place] <= good, 1, 0))
    return code


def label_probabilities(count: np.ndarray, passes: int = 100, slips: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a good text for each vote pattern, and each rule's accuracy, by expectation-maximisation.

    ``count`` has the number of texts of each pattern. Each rule has one rate of bad votes among
    good texts and one among bad texts. A text can be bad in one way only, so
    the rules are taken to call at most the share ``slips`` of good texts bad.
    """
    digits = np.array(np.unravel_index(np.arange(len(count)), (3,) * len(RULES)))
    bad = np.column_stack([np.full(len(RULES), slips), np.full(len(RULES), 0.4)])
    prior = 0.8
    for _ in range(passes):
        likely = [np.log(np.where(digits == 2, bad[:, [k]], np.where(digits == 1, 1 - bad[:, [k]], 1))).sum(0) for k in (0, 1)]
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0] + np.log((1 - prior) / prior), -50, 50)))
        for k, weight in enumerate((count * good, count * (1 - good))):
            bad[:, k] = ((digits == 2) @ weight + 1 + k) / ((digits > 0) @ weight + 4)
        bad[:, 0] = np.minimum(bad[:, 0], slips)
        prior = float(np.clip((count @ good + 1) / (count.sum() + 2), 0.01, 0.99))
    return good, prior * (1 - bad[:, 0]) + (1 - prior) * bad[:, 1]


def fit_quality(docs: DataFrame, rows: int = 6_000, passes: int = 400) -> QualityModel:
    """Fit on ``docs`` (text). The rules vote on every text; the scorer learns from about ``rows`` of them.

    Copies of a text count once there, which bounds what the fit brings to the driver: BUCKETS
    numbers a text. An empty table gives a model that scores every text 0.5.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"))

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                found += np.bincount(votes(measures(data, offsets)), minlength=len(found))
        pattern = np.flatnonzero(found)
        yield pa.record_batch({"pattern": pa.array(pattern), "n": pa.array(found[pattern])})

    counted = docs.mapInArrow(count_votes, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()
    if not len(counted):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, {})
    count = np.zeros(3 ** len(RULES))
    count[counted["pattern"]] = counted["n"]
    good, accuracy = label_probabilities(count)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                features = shape_features(data, offsets)
                yield pa.record_batch({
                    "label": pa.array(good[votes(measures(data, offsets))]),
                    "features": pa.array([x.tobytes() for x in features], pa.binary()),
                })

    sample = draw_texts(docs, rows).mapInArrow(sampled, "label double, features binary").toPandas()
    if not len(sample):
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(good @ count / max(1e-9, (1 - good) @ count))), {})
    features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, BUCKETS)
    label = sample["label"].to_numpy(np.float32)
    weights, intercept, speed = np.zeros(BUCKETS, np.float32), np.float32(0), np.zeros(BUCKETS + 1, np.float32)
    for _ in range(passes):
        wrong = 1 / (1 + np.exp(-(features @ weights + intercept))) - label
        speed = np.float32(0.9) * speed - np.float32(2) * np.append(wrong @ features / np.float32(len(label)), wrong.mean())
        weights, intercept = weights + speed[:-1], intercept + speed[-1]
    names = [name for name, _, _ in RULES]
    return QualityModel(weights.astype(np.float32), float(intercept), dict(zip(names, accuracy.tolist(), strict=True)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, from 0 to 1, to ``docs``: how likely the whole text is well-formed prose.

    An empty or null text gets the intercept's score. Other columns are kept; one named quality is replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, data, offsets in text_chunks(texts):
            score = shape_features(data, offsets) @ broadcast.value.weights + broadcast.value.intercept
            out.append(1 / (1 + np.exp(-np.clip(score, -700, 700).astype(float))))
        return pa.array(np.concatenate(out))

    return docs.withColumn("quality", quality(F.col("text").cast("string")))
