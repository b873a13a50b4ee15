"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Every shard owns many short arcs of a ring, and a document belongs to the arc
its id hashes to. A shard takes at most its capacity; documents beyond it go
on clockwise to the next shard with room. Capacities differ by one at most,
so the shards end up equally full, while adding a shard moves few documents.

Only counts per arc reach the driver, a number that is fixed however many
documents there are. They decide which run of places on the ring goes to
which shard, and each document finds its run by joining on its arc.
"""

from __future__ import annotations

from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text import read_table
from petledger.operators.joins import number_rows

ARCS = 4096
POINTS = 64


def owners(shards: int, arcs: int = ARCS, points: int = POINTS) -> list[int]:
    """The shard that owns each arc: the one with the next virtual node clockwise."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            place = xxhash.xxh64_intdigest(f"{shard}:{point}") % arcs
            while nodes.get(place, shard) != shard:
                place = (place + 1) % arcs
            nodes[place] = shard
    owned, shard = [0] * arcs, nodes[min(nodes)]
    for arc in reversed(range(arcs)):
        shard = owned[arc] = nodes.get(arc, shard)
    return owned


def deal(counts: list[int], owned: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (arc, first, last, shard, slot): the arc's documents number first to last - 1 go to the shard from slot on.

    Shards first take the documents of their own arcs, in ring order, then
    what overflows from the arcs before theirs.
    """
    total = sum(counts)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    runs, over = [], []

    def take(arc: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, free[shard])
        if n:
            runs.append((arc, first, first + n, shard, filled[shard]))
            free[shard] -= n
            filled[shard] += n
        return first + n

    for arc, n in enumerate(counts):
        if (left := take(arc, 0, n, owned[arc])) < n:
            over.append((arc, left, n))
    for arc, first, last in over:
        at = arc
        while first < last:
            at = (at + 1) % len(owned)
            first = take(arc, first, last, owned[at])
    return runs


def shard(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, 0 to ``shards`` - 1, and ``slot``, the row's gapless place in its shard.

    Counts differ by one at most between shards. Rows with a null or repeated
    key share a place on the ring and are dealt like others; ties are ordered
    by the remaining columns, so equal rows are interchangeable. An empty table
    gives no rows. Earlier ``shard`` and ``slot`` columns are replaced.
    """
    docs = docs.drop("shard", "slot")
    placed = docs.withColumn("_at", F.xxhash64(key))
    numbered = number_rows(placed, ["_at", *docs.columns], "_place", 0)
    arc = F.pmod(F.shiftright("_at", 64 - ARCS.bit_length() + 1) + ARCS // 2, F.lit(ARCS)).cast("int")
    numbered = numbered.withColumn("_arc", arc)
    counts: dict[int, int] = defaultdict(int)
    counts |= {r["_arc"]: r["count"] for r in numbered.groupBy("_arc").count().collect()}
    runs, starts, before = [], [], 0
    for a in range(ARCS):
        starts.append(before)
        before += counts.get(a, 0)
    for a, first, last, to, slot in deal([counts.get(a, 0) for a in range(ARCS)], owners(shards), shards):
        runs.append((a, starts[a] + first, starts[a] + last, to, slot))
    table = docs.sparkSession.createDataFrame(runs, "_arc int, _first long, _last long, shard int, _slot long")
    inside = (F.col("_place") >= F.col("_first")) & (F.col("_place") < F.col("_last"))
    return (
        numbered.join(F.broadcast(table), "_arc")  # at most one run for each arc and two for each shard
        .where(inside)
        .select(*docs.columns, "shard", (F.col("_slot") + F.col("_place") - F.col("_first")).alias("slot"))
    )


def documents_sharded(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
