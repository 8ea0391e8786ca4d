"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.snapshots import publish


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Replace each node's links by links from its neighbours to the smallest of them.

    The smallest neighbour is a partial aggregate, so a node with very many
    links is combined before it is shuffled.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b`` bigint).

    Alternates two steps until nothing changes: larger neighbours link to the
    smallest neighbour, then each node and its smaller neighbours do.  Paths
    shrink fast, and no node's links are ever gathered.  Each round is written
    to the shared checkpoint folder, so a lost executor costs one round.
    """
    links = publish(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        small = _towards_smallest(large)
        links = publish(small.select("a", F.col("root").alias("b")).union(small.select("b", "root")).where("a <> b")
                        .distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
