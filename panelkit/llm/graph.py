"""Connected components: inside one task with numpy, and over a whole table with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import cut_lineage


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the links ``a[i] - b[i]`` to a forest in which ``root[x]`` is the lowest node reachable
    from ``x``; the result has the same form."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def _edges(df: DataFrame, one: str, other: str) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    a, b = F.col(one), F.col(other)
    return df.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node, component`` for every node with a link to a smaller one in its component, where
    ``component`` is the smallest node reachable. Nodes absent from the result are their own.

    Alternates the two star contractions: every node first hands its larger neighbours, then all
    of its smaller ones, to the smallest neighbour it knows, until the edges no longer change.
    Each round is two aggregations joined back on their key, so a node with very many neighbours
    is a skewed join that Spark splits, never one task's list.
    """
    edges = cut_lineage(_edges(links, one, other))
    seen = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        lowest = lowest.select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("low").alias("v"),
        )
        edges = cut_lineage(small.distinct())
        now = _fingerprint(edges)
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
