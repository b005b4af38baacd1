"""Connected components of a large graph of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each node's component, for links between nodes 0..n-1."""
    root = np.arange(n)
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        apart = low != high
        if not apart.any():
            break
        left, right = left[apart], right[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (its component's smallest node) of every node in `links(u, v)`.

    Alternates two steps until the links are stars: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components and need one aggregate and one join; a node with very many links
    is combined before the shuffle and split by adaptive skew joins. Nodes whose
    only link is to themselves are left out.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
        seen = state
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u")
        links = smaller.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
        links = links.select("l.u", "l.v").where("u <> v").distinct().checkpoint()
