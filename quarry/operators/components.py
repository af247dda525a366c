"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node, the
    component being its smallest node.

    Nodes are numbers; edges have no direction. Edges with a NULL end and from
    a node to itself are left out. Every round hangs the larger neighbours of
    each node, then the node and its smaller neighbours, under the smallest
    one, until each component is a star. The number of rounds grows with the
    logarithm of the component's size, never with its width, and the edges do
    not become more. A node with very many edges is only ever grouped by its
    minimum and joined, so no task holds its neighbours together.
    """
    hi, lo = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    usable = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    links = materialize(usable.select(hi, lo).distinct(), "links")
    seen = None
    while (mark := _fingerprint(links)) != seen:
        seen = mark
        links = materialize(_hang_smaller(_hang_larger(links)), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and the sum of their hashes: equal for equal sets."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one (or itself)."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
