"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlytics.llm.texts import saved


def local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``nodes`` numbered nodes reaches by the links (a, b)."""
    root = np.arange(nodes)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with ``component``, the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``. Nodes hand the smallest neighbour they
    know to their larger and then to their smaller neighbours, until every
    component is a star around its smallest node. Every step is a minimum per
    node, joined back, so a node with very many links is never gathered whole.
    Steps are written to the shared folder. No links give no rows.
    """

    def state(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = saved(df, "components")
        row = table.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        return table, tuple(row)

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    table, now = state(pairs.distinct())
    while now[0]:
        both = table.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        table, after = state(smaller.filter("a != b").distinct())
        if after == now:
            break
        now = after
    centres = table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
