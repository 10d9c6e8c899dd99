"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callsift.llm.tables import stored


def _stored_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct edges (u, v), stored, with their number and the sum of their hashes, which the write itself takes."""
    seen = Observation()
    sums = F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("hashes")
    return stored(edges.where("u != v").distinct().observe(seen, *sums), "links"), seen.get


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node that ``links`` (a, b) names.

    Alternating star contractions: every node hands its larger neighbours, then its
    smaller ones, to the smallest it knows, until nothing changes. Each pass is two
    aggregations and joins on the node, and its result is stored, so a hub with any number
    of neighbours is only ever counted, never gathered. Both sides of a join lie by node
    already: merging them spares the driver a broadcast in every pass.
    """
    edges, state = _stored_edges(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low.hint("merge"), "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges, now = _stored_edges(small.select("e.u", "e.v"))
        if now == state:
            break
        state = now
    # Every edge now leads from a node to its component's smallest one.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components once ``links`` (a, b) are added to those ``found`` before.

    What is found already goes in as stars, which need no more passes of their own, so the
    passes follow the new links rather than all links so far.
    """
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
