"""Personal data in texts: exact patterns, and further spans chosen by boosted trees.

Generators with high recall propose spans that may overlap. Boosted trees rate each from its
format and the words before it; spans above a threshold set on held-out examples are
reported. The trees learn from made-up examples of personal and of harmless strings, so no one's
data is needed to train them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosting import Node, fit_trees, tree_chance
from tillroll.llm.spans import Span, add_spans, apart, matches

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Only from the start of a number, since what fails there fails at its other digits too.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Leftmost addresses, found from their at signs."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            after = domain.end()
        at = text.find("@", max(at + 1, after))
    return found


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_personal_data(text: str) -> list[Span]:
    """Exact patterns by kind, then start: mail and network addresses, card numbers with a valid check digit, phones."""
    found = _emails(text)
    found += matches(_IP, "ip", text, lambda m: all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in m[0].split(".")))
    found += matches(_CARD, "card", text, lambda m: 16 <= len(x := _digits(m[0])) <= 19 and luhn(x))
    found += matches(_PHONE, "phone", text, lambda m: 8 <= len(_digits(m[0])) <= 15)
    return found


#: What may be personal data besides grouped numbers: account numbers and addresses spelt out.
GENERATORS = (
    ("account", re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])")),
    ("address", re.compile(r"[A-Za-z0-9._+-]{2,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,63})+")),
)
_GROUP = re.compile(r"(?<![0-9A-Za-z])[0-9]+(?![0-9A-Za-z])")
_BETWEEN = re.compile(r"[ ()./-]+")
#: Numbers or words that a span is joined to, tightly or by blanks.
_TIGHT_BEFORE, _TIGHT_AFTER = re.compile(r"[0-9A-Za-z][ ()]?[./()-]$"), re.compile(r"[./()-][ ()]?[0-9A-Za-z]")
_LOOSE_BEFORE, _LOOSE_AFTER = re.compile(r"[0-9] +$"), re.compile(r" +[(+]?[0-9]")
#: Words shortly before a span that speak for or against personal data.
_FOR = re.compile(r"phone|tel|call|fax|mobile|cell|ssn|social|passport|iban|account|card|contact|mail|reach", re.I)
_AGAINST = re.compile(r"version|page|isbn|order|part|serial|date|year|price|total|from|between|chapter|[$€£%#]", re.I)
#: Made-up formats: 9 stands for a digit, L for a capital letter, a for small letters.
_PERSONAL = (
    "999-99-9999", "(999) 999-9999", "999-999-9999", "999.999.9999", "099 9999 9999", "09999 999999", "9999-9999-9999-9999",
    "LL99 9999 9999 9999 9999 99", "LL99LLLL99999999999999", "aaa.aaa (at) aaaa.aaa", "aaaa [at] aaaaa [dot] aaa",
)
_NUMBERS = _PERSONAL[:7]
_HARMLESS = (
    "9999-99-99", "99/99/9999", "99.99.9999", "9.9.99.999", "9 999 999", "999.999.999", "9999-9999", "978-9-9999-9999-9", "99999999",
    "9999999999999999", "9 9 9 9 9", "99-99-99", "99.9999 99.9999", "99999-999-99", "9999 9999", "99 99 99 99 99 99 99",
)


def number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Every run of 7 to 33 characters from the start of a group of digits to the end of the same or a later one.

    Numbers side by side are thus proposed alone and together.
    """
    groups = [x.span() for x in _GROUP.finditer(text)]
    for place, (start, _) in enumerate(groups):
        lead = text[start - 1] if start else ""
        for last in range(place, len(groups)):
            end = groups[last][1]
            if end - start > 32 or (last > place and not _BETWEEN.fullmatch(text, groups[last - 1][1], groups[last][0])):
                break
            first = start - (lead == "+" or (lead == "(" and ")" in text[start:end]))
            if end - first >= 7:
                yield first, end


def features(text: str, start: int, end: int) -> np.ndarray:
    """Format and context of a span as numbers."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    groups = [len(x) for x in re.findall(r"[0-9]+", span)] or [0]
    return np.array([
        sum(groups), len(groups), groups[0], groups[-1], max(groups), len(span), *(span.count(x) for x in " -./("),
        sum(map(str.isalpha, span)), span[0] == "0", bool(_FOR.search(before)), bool(_AGAINST.search(before)),
        bool(_TIGHT_BEFORE.search(before)), bool(_TIGHT_AFTER.match(text, end)),
        bool(_LOOSE_BEFORE.search(before)), bool(_LOOSE_AFTER.match(text, end)),
    ], float)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the probability from which a span is reported."""

    trees: list[Node]
    threshold: float


def made_up_examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of random strings in the formats above, some after a telling word.

    Half of them stand beside other numbers; there, parts of strings and several taken as one are harmless.
    """
    draw, rows, labels = random.Random(seed), [], []
    for _ in range(count):
        label = draw.random() < 0.5
        known = ("call ", "SSN: ", "account ", "contact ") if label else ("version ", "order ", "page ", "date ")
        before = draw.choice(known) if draw.random() < 0.4 else "and the "
        form = draw.choice(_PERSONAL if label else _HARMLESS)
        make = {"9": string.digits, "L": string.ascii_uppercase}
        fill = lambda form: "".join(draw.choice(make[x]) if x in make else x for x in form)
        if draw.random() < 0.5:
            span = fill(form)
            text, start, end = before + span, len(before), len(before) + len(span)
        else:
            text, known = before, set()
            for other in draw.choices((draw.choice(_NUMBERS), "99", draw.choice(_HARMLESS)), (6, 2, 1), k=draw.randint(1, 3)) + [draw.choice(_NUMBERS)]:
                item = fill(other)
                if other in _NUMBERS:
                    known.add((len(text), len(text) + len(item)))
                text += item + " "
            start, end = draw.choice([x for x in number_spans(text) if (x in known) == label] or sorted(known))
            label = (start, end) in known
        rows.append(features(text, start, end))
        labels.append(label)
    return np.array(rows), np.array(labels, float)


def fit_spans(precision: float = 0.995, examples: int = 4_000) -> SpanModel:
    """Train the trees and set the lowest threshold that reaches ``precision`` on held-out examples."""
    trees = fit_trees(*made_up_examples(examples, seed=1))
    rows, labels = made_up_examples(examples, seed=2)
    chance = np.array([tree_chance(trees, row) for row in rows])
    order = np.argsort(-chance)
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    reached = np.flatnonzero(right >= precision)
    return SpanModel(trees, max(0.5, float(chance[order][reached[-1]])) if len(reached) else 1.1)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add base_spans (exact patterns) and spans (also those the trees chose) to ``docs`` (text).

    Chosen spans overlap neither an exact one nor a likelier chosen one. A null text is empty;
    repeated rows are scanned alike.
    """

    def chosen(text: str, base: list[Span]) -> list[Span]:
        proposed = [("number", *x) for x in number_spans(text)]
        for kind, pattern in GENERATORS:
            proposed += matches(pattern, kind, text, lambda m: True)
        rated = []
        for kind, start, end in proposed:
            chance = tree_chance(model.trees, features(text, start, end))
            if chance >= model.threshold:
                rated.append((chance, kind, start, end))
        rated.sort(key=lambda x: (-x[0], x[2]))
        return sorted(apart([x[1:] for x in rated], base), key=lambda x: x[1])

    
    def order(span: Span) -> tuple:
        kind, start, end = span
        return KINDS.index(kind) if kind in KINDS else len(KINDS), kind, start, end

    return add_spans(docs, base_personal_data, chosen, order)


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of scanned ``docs`` (text, spans) in the text by its kind in brackets.

    Where exact spans overlap, the text from the first to the last of them is replaced once.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            parts, after = [], 0
            for span in sorted(found or [], key=lambda x: (x["start"], -x["end"])):
                if span["start"] >= after:
                    parts += [text[after : span["start"]], f"[{span['kind']}]"]
                after = max(after, span["end"])
            out.append(None if text is None else "".join(parts) + text[after:])
        return pa.array(out, pa.string())

    return docs.withColumn("text", redacted("text", "spans"))
