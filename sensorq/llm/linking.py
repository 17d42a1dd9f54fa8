"""Linking similar items: bounded comparison cells, local sets, components.

An item is a long (a fingerprint or an id). Candidates for a link share a
group. A group of any size is dealt over cells of bounded size, each cell
reports its links as a forest (one edge per item at most, never all pairs),
and connected() joins those forests into components with Spark joins.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.tables import dropped, stored
from sensorq.plans.joins import join_small


def comparison_cells(df: DataFrame, group: str, item: str, limit: int) -> DataFrame:
    """Add low and high, the cell of a group in which a row is compared, and part.

    A group of at most limit rows is one cell. A larger one is dealt into
    parts by a hash of the item; each pair of parts is a cell, so every two
    members still meet in exactly one cell or, within a part, in that
    part's own cell. No cell holds much more than 2 * limit rows.
    """
    large = df.groupBy(group).count().where(F.col("count") > limit)
    parts = large.select(group, F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    dealt = join_small(df, parts, group).withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(item, F.lit(1)), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(
        *df.columns, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )


class LocalSets:
    """Disjoint sets of the numbers 0..n-1; the smallest member names a set."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, members: np.ndarray) -> np.ndarray:
        found = self.parent[members]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                break
            found = above
        self.parent[members] = found
        return found

    def join(self, members: np.ndarray) -> None:
        """Put all members into one set."""
        roots = np.unique(self.roots(members))
        self.parent[roots] = roots[0]


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _smallest_neighbour(both).select("a", F.least("a", "m").alias("m"))
    joined = both.where(F.col("b") > F.col("a")).join(lowest, "a")
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = _smallest_neighbour(edges)
    others = edges.join(lowest, "a").where(F.col("b") != F.col("m"))
    moved = others.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Components of links (columns a, b): each linked item and its root.

    Returns item and root, the smallest item reachable; items without a link
    to another one are absent. Alternates two steps that hang the neighbours
    of each item on the smallest of them, until all components are stars;
    the number of rounds grows with the logarithm of the longest chain.
    Every step is joins and combining aggregates, with no group in one task,
    and each round reads the finished table of the round before.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root"))
        state, before = now, edges
        edges = stored(_small_star(_large_star(edges)), "links")
        dropped(before)
