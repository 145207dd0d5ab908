"""Groups of linked items: spanning links inside a task, connected components across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.runtime import checkpointed, ship_by_value

ship_by_value(__name__)


class Forest:
    """Groups of ``n`` numbered items, merged link by link; keeps one number per item, not the links."""

    def __init__(self, n: int) -> None:
        self.group = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of every pair ``a[i], b[i]``; a group is named by its smallest item."""
        group = self.group
        while True:
            x, y = group[a], group[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(group, up := group[group]):
                group = up
            self.group = group

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from every item to its group's smallest item, without those to itself."""
        items = np.flatnonzero(self.group != np.arange(len(self.group)))
        return items, self.group[items]


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``id, component_id``.

    ``links`` holds ``a, b`` longs in any order and number; ids that occur in no
    link to another id are absent.  Alternates two steps until nothing changes:
    every id hands the smallest id it knows to its larger neighbours, then to its
    smaller ones.  That takes a number of passes logarithmic in the group size,
    never gathers a group in one task, and each pass is checkpointed.
    """
    edges = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a != b").distinct()
        edges = checkpointed(smaller)
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = now
