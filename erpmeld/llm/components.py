"""Connected components of graphs too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmeld.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge: ``node``, ``root``.

    ``edges`` has two columns of node numbers, in any direction and with
    repeats; rows with a null and loops are ignored.  Alternates the large-star
    and small-star steps, which keep the edge count and end after few rounds
    also on long chains.  Every step is a minimum per node, combined before the
    shuffle, and an equi-join that adaptive execution splits at hubs.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    edges, before = stored(edges.distinct(), "edges"), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least).distinct(), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a[i]`` and ``b[i]`` for all i, in place.

    ``parent`` holds the group of every position, named by its smallest member.
    """
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
