"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a and b, bigint).

    ``component`` is the smallest node reachable. Each pass hangs the larger neighbours
    of every node below its smallest neighbour, then the smaller ones, until nothing
    moves; the number of passes grows with the logarithm of the longest path. Minima
    are combined before the shuffle and join on their key, so a node with very many
    links is no burden to one task. Links with a null end and loops are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = cut_lineage(edges), None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(lowest.select("u", "m")).distinct())
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of the links, to see whether a pass changed them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1_000_003)).first())
