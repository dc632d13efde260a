"""Document fingerprints by I-Match with several randomised lexicons.

A lexicon holds the terms whose document frequency lies in a band: frequent enough to be no
typing error, rare enough to say something about a text. A text's terms in the lexicon are made
distinct, sorted and hashed once for each of several random parts of the lexicon. A small edit
changes only the hashes of parts that hold a changed term. All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Random parts of the lexicon: EACH of every size. The largest hold a quarter of the terms, and each further one
#: half of the terms of the one before it. Small parts suit long texts.
SIZES, EACH = 6, 8
PARTS = SIZES * EACH
#: Texts with fewer lexicon terms than this are fingerprinted by all their terms.
LEAST = 3
#: The lexicon is a table of several levels, each half as long as the one before it. On each, a term has the place that
#: its hash gives when shifted by so many bits.
SHIFTS = (0, 13, 26, 39, 47)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of terms as a constant array, with 0 where there is none; the first level has ``size`` places."""

    places: Column
    size: int

    def holds(self, places: Column, term: Column) -> Column:
        """Whether a term, given by its hash, is in ``places``, the lexicon's own: one look at each level."""
        found = F.lit(False)
        for level, shift in enumerate(SHIFTS):
            place = F.shiftright(term, shift).bitwiseAND(F.lit((self.size >> level) - 1)).cast("int")
            found = found | (F.get(places, place + _start(level, self.size)) == term)
        return found


def _start(level: int, size: int) -> int:
    """The first place of a level: all earlier levels together."""
    return 2 * size - (2 * size >> level)


def terms(text: Column) -> Column:
    """Distinct words of a text in lower case, without what is neither letter nor digit around them."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")), "")


def lexicon(docs: DataFrame, least: float = 0.002, most: float = 0.05) -> Lexicon:
    """The terms that between ``least`` and ``most`` of all ``docs`` (text) hold, every one of them.

    However many texts there are, their number is at most the mean number of distinct terms of a text divided by ``least``.
    """
    held = docs.select(F.explode(terms(F.col("text"))).alias("term")).select(F.xxhash64("term").alias("term"))
    counted = held.groupBy("term").agg(F.count("*").alias("n"))
    total = docs.count()
    known = counted.where(F.col("n").between(max(2, least * total), max(2, most * total)))
    return placed(sorted(row.term for row in known.select("term").collect()))


def placed(hashes: list[int]) -> Lexicon:
    """A lexicon of these hashes. A term takes its place on the first level where that is free."""
    size = 1 << max(6, len(hashes).bit_length())
    while True:
        table = [0] * _start(len(SHIFTS), size)
        for term in hashes:
            places = (_start(level, size) + ((term >> shift) & ((size >> level) - 1)) for level, shift in enumerate(SHIFTS))
            free = next((place for place in places if not table[place]), None)
            if free is None:
                break
            table[free] = term
        else:
            return Lexicon(F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), size)
        size *= 2


def fingerprint(text: Column, known: Lexicon) -> Column:
    """An array of PARTS hashes, 0 for a part without a term; equal texts have equal ones.

    A text with fewer than LEAST terms in ``known`` uses all its terms; one
    without any term, as an empty or null one, has the hash of the text in every part.
    """

    def of(hashes: Column, picked: Column) -> Column:
        whole = F.when(F.size(hashes) > 0, F.xxhash64(hashes)).otherwise(F.xxhash64(F.coalesce(text, F.lit(""))))
        return F.when(F.size(picked) >= LEAST, _parts(picked)).otherwise(F.array_repeat(whole, PARTS))

    hashes = F.sort_array(F.transform(terms(text), lambda term: F.xxhash64(term)))
    return _with(known.places, lambda places: _with(hashes, lambda hashes: _with(
        F.filter(hashes, lambda term: known.holds(places, term)), lambda picked: of(hashes, picked)
    )))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(picked: Column) -> Column:
    """Hash of the sorted terms in each random part, in the order of their sizes within each chain of parts.

    Seven bits of a term's hash say how far down a chain the term is held.
    """

    def chain(held: Column, number: int, size: int) -> Column:
        bits = F.lit(((4 << size) - 1) << (8 * number))

        def hashed(part: Column) -> Column:
            own = F.array(F.when(F.size(part) > 0, F.xxhash64(part)).otherwise(F.lit(0).cast("bigint")))
            return own if size == SIZES - 1 else F.concat(own, chain(part, number, size + 1))

        return _with(F.filter(held, lambda term: term.bitwiseAND(bits) == 0), hashed)

    return F.concat(*(chain(picked, number, 0) for number in range(EACH)))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For each size of parts, this is the share of equal hashes among the parts filled in either;
    the size that fits the texts best counts.
    """

    def share(size: int) -> Column:
        both = [(F.get(left, F.lit(place)), F.get(right, F.lit(place))) for place in range(size, PARTS, SIZES)]
        same = sum(((a == b) & (a != 0)).cast("int") for a, b in both)
        return same / F.greatest(F.lit(2), sum(((a != 0) | (b != 0)).cast("int") for a, b in both))

    return F.greatest(*map(share, range(SIZES))).cast("double")
