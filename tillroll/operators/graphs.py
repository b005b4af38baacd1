"""Groups of linked rows, and everything above a node of a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """member and leader of everyone who is linked to someone else, over any number of links.

    The leader is the group's smallest member. In each round all neighbours of a member
    are linked to the smallest of them, once for the larger and once for the smaller
    neighbours, until only links to leaders are left. That takes about as many rounds as
    the logarithm of the longest chain. Only links are shuffled, never whole groups.
    """
    links = pairs.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where("high > low").distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        around = links.union(links.select("low", "high")).toDF("member", "other")
        least = around.groupBy("member").agg(F.least("member", F.min("other")).alias("least"))
        up = around.where("other > member").join(least, "member").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = down.union(least).distinct().checkpoint()
    leaders = links.select(F.col("low").alias("member")).distinct()
    return links.toDF("member", "leader").union(leaders.select("member", F.col("member").alias("leader")))


def ancestors(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """(node, ancestor) for every node, itself included, and all nodes above it.

    The steps known so far are joined with themselves, so each round doubles their length.
    A pair is kept once, so parents that form a cycle end as ancestors of each other.
    Parents that are no nodes are left out.
    """
    known = nodes.select(F.col(key).alias("node")).where("node is not null").distinct()
    steps = nodes.select(F.col(key).alias("node"), F.col(parent).alias("ancestor")).join(known.withColumnRenamed("node", "ancestor"), "ancestor", "left_semi")
    found = steps.select("node", "ancestor").union(known.select("node", F.col("node").alias("ancestor"))).distinct().checkpoint()
    size, before = found.count(), 0
    while size > before:
        further = found.toDF("ancestor", "above")
        found = found.join(further, "ancestor").select("node", F.col("above").alias("ancestor")).distinct().checkpoint()
        size, before = found.count(), size
    return found
