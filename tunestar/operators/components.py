"""Connected components of a large sparse graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_stars(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of its neighbours and itself."""
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
    larger = both.join(least, "node").where("root > node")
    return larger.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("low"))
    smaller = edges.join(least, "node").where("root > low").select(F.col("root").alias("node"), "low")
    return smaller.union(least).distinct().withColumnRenamed("low", "root")


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free checksum of them."""
    mixed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for each linked node that isn't the least of its component.

    ``links`` holds pairs ``a``, ``b`` of longs or of texts; their order, repeats and self-links don't matter.  Each
    step is two joins on narrow rows, and the number of steps grows with the logarithm of the longest
    chain, not its length.  Nodes without a row are their own root.  Needs a checkpoint folder.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        edges = _small_stars(_large_stars(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges
