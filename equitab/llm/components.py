"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitab.llm.tables import stored


#: Members of a group compared at once, and the most blocks that a group is dealt into.
BLOCK, MOST_BLOCKS = 64, 64


def block_pairs(members: DataFrame, group: str, member: str, blocks: Column | None = None) -> DataFrame:
    """Deal each group's members into blocks, and repeat them so that any two blocks meet at one (group, low, high).

    ``left`` marks the members that belong to the lower block. ``blocks`` is an aggregate over
    a group's members that gives its number of blocks.
    """
    if blocks is None:
        blocks = F.least(F.ceil(F.count("*") / BLOCK), F.lit(MOST_BLOCKS))
    sizes = members.groupBy(group).agg(blocks.cast("int").alias("blocks"))
    dealt = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(*members.columns, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      (F.col("block") <= F.col("other")).alias("left"))


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links in a symmetric matrix that connect all that it connects."""
    root, found = np.arange(len(near)), []
    for i in range(len(near)):
        others = np.flatnonzero(near[i, :i])
        for r, j in zip(*np.unique(root[others], return_index=True)):
            if r != root[i]:
                found.append((i, int(others[j])))
                root[root == root[i]] = r
    return found


def _toward_least(pairs: DataFrame, keep_all: bool) -> DataFrame:
    """Link each node's neighbours to the least of them (or to the node, if less).

    ``pairs`` has each node (a) with its neighbours (b). With keep_all False only
    neighbours above the node are moved.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = pairs.join(least, "a")
    if keep_all:
        own = least.where("least < a").select("a", F.col("least").alias("b"))
        return moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()
    return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: rows (node, component) for ``links`` (a, b), two ids per row.

    Large-star and small-star steps take turns until the links form stars. Each
    step is a grouped minimum and a join, which also spreads a node with very many links.
    Links from a node to itself or with a null end are ignored, repeats do no harm.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("ok"))
    tree = stored(ends.where("ok").drop("ok").distinct(), "links")
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tree.select("b", "b").distinct())
        before = state
        both = tree.union(tree.select("b", "a"))
        large = _toward_least(both, keep_all=False)
        tree = stored(_toward_least(large, keep_all=True), "links")
