"""Exact links within candidate groups of item sets.

A candidate search puts every member that could match into the group of a leader. Here
the links at or above a Jaccard similarity are found without listing the pairs of a group:
first each member is compared with its leader, which joins groups of copies at once; then
only groups whose members still lie in different components are compared whole, in square
blocks of bounded size, as products of membership matrices. Small blocks share a product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage

#: Members on each side of a block; a task holds two sides.
BLOCK = 500
#: Columns of the membership matrix multiplied at once.
SLAB = 4096
#: Members of small blocks compared in one product.
RUN = 64


def similar(shared: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether the Jaccard similarity reaches percent / 100, in whole numbers."""
    return 100 * shared >= percent * (left + right - shared)


#: Turns texts into their sorted sets of distinct numbers, one by one.
TextSets = Callable[[pa.Array], Iterator[np.ndarray]]


def group_components(groups: DataFrame, texts: DataFrame, percent: int, as_sets: TextSets) -> DataFrame:
    """Return (node, component) for all ids linked within ``groups``.

    ``groups``: distinct (leader, member) ids, leader and member different, and ``close``,
    false where the two are known not to match each other. ``texts``: one
    row (id, text) for each of them. Texts are smaller than their sets, so sets are made where they
    are compared. Ids without a link are left out.
    """

    def with_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(as_sets(batch["text"]), as_sets(batch["leader_text"]), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(bool(similar(shared, len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = groups.where("close").join(texts.withColumnRenamed("id", "member"), "member")
    pairs = pairs.join(texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader")
    pairs = pairs.select(F.col("leader").alias("a"), F.col("member").alias("b"), "text", "leader_text")
    found = connected_components(pairs.mapInArrow(with_leader, "a bigint, b bigint"))

    members = groups.select("leader", F.col("member").alias("id")).union(groups.select("leader", "leader").distinct())
    members = members.join(found.withColumnRenamed("node", "id"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    parted = members.groupBy("leader").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    parted = parted.where("lo < hi").select("leader", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    blocks = in_blocks(members.join(parted, "leader"), "id").join(texts, "id")
    # Most blocks have a few members, so a task reads them in order and compares many at once.
    key = ["leader", "low", "high"]
    ordered = blocks.select(*key, "id", "text").repartition(*key).sortWithinPartitions(*key, "id")
    more = ordered.mapInArrow(lambda batches: _sorted_links(batches, percent, as_sets), "a bigint, b bigint")
    more = cut_lineage(more.distinct())
    if more.isEmpty():
        return found
    return connected_components(more.union(found.select("node", "component")))


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Repeat each row of a group for every pair of blocks (low, high) that its own block is in.

    The column ``blocks`` holds the group's number of blocks; every two rows of a group
    meet in at least one pair. ``own`` is the row's own block.
    """
    own = F.pmod(F.xxhash64(key), F.col("blocks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return rows.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).drop(
        "other", "blocks"
    )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1
    owner, column = owner[common], column[common]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, SLAB):
        part = slice(*np.searchsorted(column, [first, first + SLAB]))
        matrix = np.zeros((len(sets), min(SLAB, columns - first)), np.float32)
        matrix[owner[part], column[part] - first] = 1
        shared += matrix @ matrix.T
    np.fill_diagonal(shared, [len(x) for x in sets])
    return shared.astype(np.int64)


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """Row number of the first row that each row reaches in a symmetric boolean matrix."""
    lowest = np.arange(len(linked))
    while True:
        new = np.minimum(lowest, np.where(linked, lowest, len(linked)).min(axis=1, initial=len(linked)))
        if (new == lowest).all():
            return lowest
        lowest = new


def _sorted_links(batches: Iterator[pa.RecordBatch], percent: int, as_sets: TextSets) -> Iterator[pa.RecordBatch]:
    """The links of all blocks in rows sorted by leader, low, high and id; a block may go on in the next batch."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _block_starts(table)
        yield _block_links(table.slice(0, starts[-1]), starts[:-1], percent, as_sets)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield _block_links(rest, _block_starts(rest), percent, as_sets)


def _block_starts(table: pa.Table) -> np.ndarray:
    """The first row of each block."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in ("leader", "low", "high"):
        value = table[name].to_numpy()
        new[1:] |= value[1:] != value[:-1]
    return np.flatnonzero(new)


def _block_links(table: pa.Table, starts: np.ndarray, percent: int, as_sets: TextSets) -> pa.RecordBatch:
    """Link each row of a block to the smallest id it reaches within the block.

    Blocks are taken together up to ``RUN`` rows; a larger one is taken alone.
    """
    ids, edges = table["id"].to_numpy(), np.append(starts, len(table))
    block = np.repeat(np.arange(len(starts)), np.diff(edges))
    sets = chain.from_iterable(as_sets(chunk) for chunk in table["text"].chunks)
    a, b, first = [ids[:0]], [ids[:0]], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + RUN, "right")) - 1)
        rows = slice(edges[first], edges[last])
        members = list(islice(sets, int(edges[last] - edges[first])))
        sizes = np.array([len(x) for x in members])
        linked = similar(shared_counts(members), sizes[:, None], sizes[None, :], percent)
        linked &= block[rows, None] == block[None, rows]
        own = ids[rows]
        low = own[lowest_reachable(linked)]
        a.append(own[low < own])
        b.append(low[low < own])
        first = last
    return pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})
