"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node points its larger
neighbours to the smallest node it knows, then its smaller ones. Each step is
a grouped minimum, combined before the shuffle, and a join whose skewed
partitions adaptive execution splits, so no node's neighbours are gathered in
one place. Each round is written to the shared checkpoint folder, which keeps
the lineage short and lets a lost executor's work be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.operators.joins import materialize


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b; each a's smaller neighbours and a itself point to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smallest.select("a", F.col("least").alias("b")).unionByName(moved).distinct()


def _point_larger(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b; each node's larger neighbours point to the smallest node in its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link, ``component`` being the smallest node reachable.

    ``links`` has two columns of one orderable type. Repeated links, links in
    either direction, links from a node to itself and rows with a null are
    fine; the last two add no node. No links give no rows.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, before = materialize(links.distinct(), "links"), None
    while True:
        sums = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or not sums[0]:
            break
        before = sums
        links = materialize(_point_to_smallest(_point_larger(links)), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(roots)
