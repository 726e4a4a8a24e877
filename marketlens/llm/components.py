"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _star(edges: DataFrame) -> DataFrame:
    """One round over links (u, v), u > v: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("node"), F.least("u", "least").alias("least"))
    large = (both.join(least, both["u"] == least["node"]).filter("v > u")
             .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
    root = large.groupBy("u").agg(F.min("v").alias("least")).withColumnRenamed("u", "node")
    joined = large.join(root, large["u"] == root["node"])
    small = joined.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return small.union(root.select("node", "least")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has the integer columns ``u`` and ``v``; direction, repeats and
    self-links don't matter. Returns ``node`` and ``root`` for every node with
    a link to another node that is not itself the root of its component.

    The rounds alternate between large and small stars, whose number grows
    with the logarithm of the largest component; each is stored, so a lost
    executor costs one round at most.
    """
    links = materialize(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = tuple(state)
        links = materialize(_star(links))


class Forest:
    """Components within one task: merges batches of links between the nodes
    0 to ``size`` - 1 and keeps the smallest node of each component."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.parent, high, low)
            self._flatten()
            a, b = high, low

    def _flatten(self) -> None:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return
            self.parent = up
