"""Near-duplicate embeddings by spherical-cap filters.

Filter directions come from random product codes: each is a combination of one short random
vector per half of the coordinates, so that all directions a vector is close to can be listed half by
half without trying every one. Directions of one code are alike, and a pair that misses one of them
often misses all. So there are several codes, each for vectors rotated in its own way. Vectors that
share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.candidates import in_blocks, lowest_reachable
from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage, written_table

#: Vectors on each side of a block of comparisons.
BLOCK = 1000
#: Random directions in fewer dimensions are too much alike to tell vectors apart.
LEAST_WIDTH = 64


@dataclass(frozen=True)
class CapFilters:
    """For each code a rotation and the random vectors of both halves; the least sum of products that passes a filter."""

    codes: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    threshold: float


def cap_filters(count: int, width: int, cosine: float, bucket: int = 512, common: float = 15.0, codes: int = 8, seed: int = 7) -> CapFilters:
    """Filters for ``count`` vectors: about ``bucket`` of them pass each, and a pair at ``cosine`` shares about ``common``.

    The threshold rises with the number of vectors, and the number of filters with it.
    """
    normal = NormalDist()
    threshold = normal.inv_cdf(1 - min(0.05, bucket / max(count, 1)))
    # Chance that both of a pair pass, by the distribution of the second given the first.
    points = threshold + np.linspace(0.005, 6, 600)
    spread = (1 - cosine**2) ** 0.5
    both = sum(normal.pdf(x) * (1 - normal.cdf((threshold - cosine * x) / spread)) * 0.01 for x in points)
    size = int(np.ceil((common / codes / both) ** 0.5))
    random = np.random.default_rng(seed)

    def half(wide: int) -> np.ndarray:
        code = random.standard_normal((size, wide))
        return code * (wide / np.maximum(1e-9, (code**2).sum(1, keepdims=True))) ** 0.5

    turns = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(codes)]
    return CapFilters([(turn, half(width - width // 2), half(width // 2)) for turn in turns], threshold)


def passed(vectors: np.ndarray, filters: CapFilters) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter that unit vectors pass, by row."""
    rows, numbers = [], []
    for place, (turn, left, right) in enumerate(filters.codes):
        # Shorter vectors are as if they ended in zeros.
        turned = vectors @ turn[: vectors.shape[1]]
        first, second = turned[:, : left.shape[1]] @ left.T, turned[:, left.shape[1] :] @ right.T
        # Only beginnings that the best second half can still lift over the threshold go on.
        row, begin = np.nonzero(first + second.max(1)[:, None] >= filters.threshold)
        at, end = np.nonzero(first[row, begin][:, None] + second[row] >= filters.threshold)
        rows.append(row[at])
        numbers.append((place * len(left) + begin[at]) * len(right) + end)
    row, number = np.concatenate(rows), np.concatenate(numbers)
    order = np.argsort(row, kind="stable")
    return row[order], number[order]


_FOUND = "id bigint, links bigint, other bigint"


def _found(classes: DataFrame, filters: CapFilters, cosine: float) -> DataFrame:
    """Links of ``classes`` (id, weight, v), all of one length, that share a filter: their number, and the smallest id reached in a block."""
    # Rows looked at together, so that their sums of both halves stay small.
    step = max(1, min(256, (1 << 23) // len(filters.codes[0][1]) ** 2))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                vectors = _unit(part["v"])
                row, number = passed(vectors, filters)
                bounds = np.searchsorted(row, np.arange(len(part) + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(number)).take(pa.array(row))
                taken = part.take(pa.array(row))
                yield pa.record_batch({
                    "filter": pa.array(number), "id": taken["id"], "weight": taken["weight"], "v": taken["v"], "filters": lists
                })

    kind = classes.schema["v"].dataType.simpleString()
    # Many times the size of the vectors, so it is made twice and not stored.
    posted = classes.mapInArrow(post, f"filter bigint, id bigint, weight bigint, v {kind}, filters array<bigint>")
    sizes = posted.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    sizes = written_table(sizes.select("filter", F.ceil(F.col("n") / BLOCK).alias("blocks")), "filters")
    blocks = in_blocks(posted.join(sizes, "filter"), "id").groupBy("filter", "low", "high")
    return blocks.applyInArrow(lambda key, table: _compare(key, table, cosine), _FOUND)


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for ``embeddings`` (vec_id, embedding).

    Vectors whose cosine, in double precision, reaches ``cosine`` are linked where they share a filter;
    of pairs right at the limit a few in a hundred are missed. Vectors of different lengths are not alike, so each
    length is searched on its own. Null or zero vectors and those with a null or non-finite component are linked
    with nothing. Rows that repeat an id count once; rows without an id are left out.
    """
    rows = embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("v")
    )
    rows = rows.groupBy("vec_id").agg(F.max("v").alias("v"))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = cut_lineage(rows.withColumn("sound", sound & F.exists("v", lambda x: x != 0)))
    # Equal vectors are one, with a weight.
    classes = cut_lineage(rows.where("sound").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    # One row for each length that occurs, which is one for all but odd tables.
    widths = classes.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).where("n > 1").collect()
    found = classes.sparkSession.createDataFrame([], _FOUND)
    for row in widths:
        own = classes.where(F.size("v") == row.width)
        found = found.union(_found(own, cap_filters(row.n, max(row.width, LEAST_WIDTH), cosine), cosine))
    found = cut_lineage(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).toDF("id", "component")
    classes = classes.join(links, "id", "left").join(parts, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    out = rows.join(classes, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.expr("vec_id = component_id"))


def _unit(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values**2).sum(1, keepdims=True))


def _compare(key: tuple, table: pa.Table, cosine: float) -> pa.Table:
    """Links of each vector in a pair of blocks, and the smallest id it reaches there.

    A pair that shares several filters is counted under the smallest one, and one whose
    vectors lie in the same block only where that block meets itself.
    """
    number, low, high = (x.as_py() for x in key)
    table = table.sort_by("id").combine_chunks()
    ids, weight = table["id"].to_numpy(), table["weight"].to_numpy()
    unit = _unit(table["v"].combine_chunks())
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    own = table["own"].to_numpy()
    linked &= (own[:, None] != own[None, :]) | (low == high)
    lists = table["filters"].combine_chunks()
    owner, held = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    some = linked.any(1)
    before = (held < number) & some[owner]
    once = linked.copy()
    if before.any():
        _, column = np.unique(held[before], return_inverse=True)
        shares = np.zeros((len(ids), column.max() + 1), np.float32)
        shares[owner[before], column] = 1
        shares = shares[some]
        once[np.ix_(some, some)] &= shares @ shares.T == 0
    links = once @ weight
    other = ids[lowest_reachable(linked)]
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "other": other[some]})
