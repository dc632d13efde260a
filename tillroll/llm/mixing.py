"""Mixing documents so that each domain gets its target share of the tokens.

A text can belong to several domains in part. A naive Bayes classifier learnt from a labelled table
gives each document its domain probabilities; projected-gradient least squares then finds how often
to use each document so that the expected tokens of every domain meet the targets. All work is
done by Spark's own functions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """Domains (None for the small ones taken as one), their log shares of labelled texts, and a table of words with a log rate for each domain."""

    domains: list[str | None]
    shares: list[float]
    words: DataFrame


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\s+")


def fit_domains(labelled: DataFrame, features: int = 2_000, rows: int = 5_000, most: int = 32) -> DomainModel:
    """Learn from ``labelled`` (text, domain): about ``rows`` texts, drawn by a hash, and their ``features`` commonest words.

    Texts without a domain are ignored. All domains beyond the ``most`` largest ones are taken as one more domain.
    """
    labelled = labelled.where("domain is not null").select("text", F.col("domain").cast("string").alias("domain"))
    share = min(1.0, rows / max(1, labelled.count()))
    sample = cut_lineage(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + int(share == 1.0)))
    largest = [row.domain for row in sample.groupBy("domain").count().orderBy(F.desc("count"), "domain").limit(most).collect()]
    sample = sample.withColumn("domain", F.when(F.col("domain").isin(largest), F.col("domain")))
    found = sample.groupBy("domain").count().orderBy(F.desc("count"), "domain").collect()
    domains, total = [row.domain for row in found], sum(row["count"] for row in found)
    words = sample.select("domain", F.explode(_words(F.col("text"))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), *(
        F.count(F.when(F.col("domain").eqNullSafe(name), 1)).alias(f"n_{place}") for place, name in enumerate(domains)
    )).orderBy(F.desc("n"), "word").limit(features)
    counts = cut_lineage(counts)
    sums = counts.agg(F.count("*").alias("n"), *(F.sum(f"n_{place}").alias(f"s_{place}") for place in range(len(domains)))).first()
    rates = [F.log((F.col(f"n_{place}") + 1) / ((sums[f"s_{place}"] or 0) + sums.n)).alias(f"w_{place}") for place in range(len(domains))]
    shares = [F.log(F.lit(row["count"] / total)) for row in found]
    logs = labelled.sparkSession.range(1).select(*shares).first() if shares else []
    return DomainModel(domains, list(logs), cut_lineage(counts.select("word", *rates)))


def domain_probabilities(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return doc_id, tokens (words of the whole text) and p, an array of the domains' probabilities.

    Rows that repeat an id count as one text, those without an id are left out. A text without a
    known word has the domains' shares.
    """
    places = range(len(model.domains))
    words = docs.where("doc_id is not null").select("doc_id", F.explode(_words(F.col("text"))).alias("word"))
    known = words.join(F.broadcast(model.words), "word", "left").groupBy("doc_id").agg(
        F.count(F.when(F.col("word") != "", 1)).alias("tokens"), *(F.sum(f"w_{place}").alias(f"s_{place}") for place in places)
    )
    scores = [F.coalesce(F.col(f"s_{place}"), F.lit(0.0)) + model.shares[place] for place in places]
    known = known.select("doc_id", "tokens", F.array(*scores).alias("s"))
    known = known.withColumn("p", F.transform("s", lambda x: F.exp(x - F.array_max("s"))))
    total = F.aggregate("p", F.lit(0.0), lambda a, x: a + x)
    return known.withColumn("total", total).select("doc_id", "tokens", F.transform("p", lambda x: x / F.col("total")).alias("p"))


def document_rates(soft: DataFrame, targets: list[float] | None = None, least: float = 0.0, evenness: float = 0.7,
                   passes: int = 30, close: float = 1e-3) -> DataFrame:
    """Add ``rate``, how often to use each document, to ``soft`` (doc_id, tokens, p).

    The expected tokens of domain d, the sum of rate * tokens * p[d], are brought to its target by least
    squares, starting from one use each; no rate falls below ``least``. ``targets`` are shares of the
    tokens; without them, each domain's own share to the power of ``evenness`` counts, which lifts
    small domains. The total is as large as needed for no domain to shrink. A pass aggregates one sum
    per domain and moves rates along the gradient. A domain's step is its gap divided by its tokens at one use
    each: as the probabilities of a document add up to one, such steps never overshoot, however much domains
    overlap, and momentum, dropped whenever the gap grows, speeds them up. If a gap of more than ``close`` of all
    tokens remains, as with targets that no rates meet, the closest rates are returned and the gap is logged.
    """
    soft = cut_lineage(soft)
    size = len((soft.select("p").first() or [[]])[0])
    p = [F.col("p")[place] for place in range(size)]

    def rate(moved: list[float]) -> Column:
        return F.greatest(F.lit(least), sum((m * x for m, x in zip(moved, p, strict=True)), F.lit(1.0)))

    def tokens(rate: Column) -> list[float]:
        return [float(x or 0) for x in soft.agg(*(F.sum(F.col("tokens") * rate * x) for x in p)).first()] if p else []

    once = tokens(F.lit(1.0))
    whole = sum(once) or 1.0
    wanted = targets or [(x / whole) ** evenness for x in once]
    factor = max((x / y for x, y in zip(once, wanted, strict=True) if y > 0), default=0.0)
    at = before = best = [0.0] * size
    least_gap = last_gap = float("inf")
    age = 0
    for _ in range(passes):
        gaps = [factor * y - x for x, y in zip(tokens(rate(at)), wanted, strict=True)]
        gap = max(map(abs, gaps), default=0.0) / whole
        if gap < least_gap:
            least_gap, best = gap, at
        if gap <= close:
            break
        age, last_gap = (0 if gap > last_gap else age + 1), gap
        stepped = [m + g / max(x, 1e-9) for m, g, x in zip(at, gaps, once, strict=True)]
        at = [new + age / (age + 3) * (new - old) for new, old in zip(stepped, before, strict=True)]
        before = stepped
    if least_gap > close:
        log.warning("a domain misses its target by %.2f %% of all tokens", 100 * least_gap)
    return soft.withColumn("rate", rate(best))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean is the rate, chosen by a hash of the key."""
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)).cast("int")


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as often as its rate (doc_id, rate) says; rows without one stay once."""
    rows = docs.select(F.col("doc_id"), F.struct("*").alias("row"))
    uses = rates.select("doc_id", copies(F.col("rate"), F.col("doc_id")).alias("uses"))
    mixed = rows.join(uses, "doc_id", "left").select("row", F.explode(F.expr("array_repeat(0, coalesce(uses, 1))")))
    return mixed.select("row.*")
