"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbours_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: every node points its (larger, or all smaller) neighbours at the least node it knows."""
    known = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        known = known.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = known.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = known.join(least, "node")
    if both_ways:
        moved = moved.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node of its component: ``(node, label)``.

    Alternates steps that point larger neighbours, then smaller neighbours, at the least
    node known, until the edges are one star per component. The number of steps grows
    with the logarithm of the longest path. Links are undirected; links of a node with
    itself and links with a null end are ignored; an empty table gives an empty table.
    Each step's edges are checkpointed, so lost executors do not replay earlier steps.
    """
    edges = (
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 20)))).first()
        if state == seen:
            break
        seen = state
        edges = _neighbours_to_least(_neighbours_to_least(edges, both_ways=True), both_ways=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
