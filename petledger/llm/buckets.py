"""Comparing the members of hash buckets, however large a bucket is.

Candidate search deals rows into buckets such that similar rows share one.
Buckets of one member need no work, and of several buckets with the same
members one is enough. A large bucket is cut into blocks, and every pair of
its blocks is compared in a group of its own, so one task never holds more
than two blocks and no link between members of different blocks is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 20_000

#: Links (a, b) found among the members to compare: builds, queries, and whether builds are compared with each other too.
Finder = Callable[[list[tuple], list[tuple], bool], Iterable[tuple[int, int]]]


def shared(members: DataFrame) -> DataFrame:
    """The (bucket, member) rows of buckets worth comparing, with the bucket's size ``n``; rows must be distinct."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("member")).alias("same"))
    one_each = sizes.where("n > 1").groupBy("n", "same").agg(F.min("bucket").alias("bucket"))
    return members.join(one_each.select("bucket", "n"), "bucket")


def link(members: DataFrame, find: Finder, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that ``find`` reports among the members of each bucket.

    ``members`` has the columns of :func:`shared` and may carry more, which
    ``find`` gets after the member. Members are compared as (member, ...) tuples.
    """
    carried = [c for c in members.columns if c not in ("bucket", "n")]
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = (
        members.withColumn("own", F.pmod(F.xxhash64("member", F.lit("block")), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") < F.col("other")).alias("query"), *carried,
        )
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, builds, queries = None, [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            keys = zip(batch["bucket"].tolist(), batch["low"].tolist(), batch["high"].tolist())
            rows = zip(*(batch[c].tolist() for c in carried))
            for k, query, row in zip(keys, batch["query"].tolist(), rows):
                if k != key:
                    if key:
                        found.extend(find(builds, queries, key[1] == key[2]))
                    key, builds, queries = k, [], []
                (queries if query else builds).append(row)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if key:
            yield pd.DataFrame(list(find(builds, queries, key[1] == key[2])), columns=["a", "b"], dtype="int64")

    return dealt.mapInPandas(compare, "a long, b long")


class Sets:
    """Which members are known to be connected, so that only links that connect more are reported."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def join(self, a: int, b: int) -> bool:
        """True if the two were not connected before."""
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b
