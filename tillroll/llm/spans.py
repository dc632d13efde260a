"""Spans found in texts: exact patterns, digests and the plumbing that both span scanners share.

A span is (kind, start, end) in code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"
_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def add_spans(docs: DataFrame, base: Callable[[str], list[Span]], more: Callable[[str, list[Span]], list[Span]],
              order: Callable[[Span], tuple]) -> DataFrame:
    """Add the columns base_spans and spans to ``docs`` (text); the second holds all spans, sorted by ``order``.

    ``base`` finds the exact patterns of a text, ``more`` adds spans to them. A null text is
    empty. Other columns are kept.
    """
    source = "span_text"
    while source in docs.columns:
        source += "_"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, both = [], []
            for text in batch[source]:
                text = text.as_py() or ""
                found = base(text)
                first.append(found)
                both.append(sorted(found + more(text, found), key=order))
            columns = [[[dict(zip(("kind", "start", "end"), x, strict=True)) for x in row] for row in rows] for rows in (first, both)]
            arrays = batch.drop_columns([source]).columns + [pa.array(x, _TYPE) for x in columns]
            names = [x for x in batch.schema.names if x != source] + ["base_spans", "spans"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    docs = docs.drop("base_spans", "spans")
    kept = docs.withColumn(source, F.col("text").cast("string"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return kept.mapInArrow(find, f"{schema}, base_spans {SPANS}, spans {SPANS}")


def count_kind(kind: str) -> Column:
    """Number of exact spans of a kind."""
    return F.size(F.filter("base_spans", lambda x: x.kind == kind)).cast("bigint")


def span_text(column: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def matches(pattern: re.Pattern, kind: str, text: str, valid: Callable[[re.Match], bool]) -> Iterator[Span]:
    """Leftmost matches that do not overlap; those that fail the test are dropped without another try."""
    return ((kind, *match.span()) for match in pattern.finditer(text) if valid(match))


def apart(found: list[Span], taken: list[Span]) -> list[Span]:
    """The spans of ``found``, in order, that overlap neither ``taken`` nor one another."""
    if not found:
        return []
    covered, out = bytearray(max(end for _, _, end in (*found, *taken))), []
    for _, start, end in taken:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in found:
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            out.append((kind, start, end))
    return out
