"""Near-duplicate documents by SimHash fingerprints, compared in BK-trees.

A fingerprint has a bit for each of 64 majority votes of a text's shingle
hashes, so similar texts differ in few bits. Fingerprints within ``max_bits``
bits of each other are linked, and linked documents form groups.

Two fingerprints within the radius agree on at least two of ``max_bits + 2``
blocks of bits. So each distinct fingerprint is dealt into one bucket for every
pair of blocks, and each bucket gets a BK-tree: a node's children are keyed by
their Hamming distance to it, and a search follows only the edges within the
radius. A tree is built and searched in the task that its bucket is shuffled
to. Broadcasting trees would need room for every fingerprint on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.buckets import BLOCK, Sets, link, shared
from petledger.llm.components import components
from petledger.llm.text import read_table
from petledger.operators.joins import materialize

BITS = 64
_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as an unsigned number; 0 without words.

    A-Z count as lower case. A text of fewer words than a shingle is one shingle.
    """
    found = (text or "").encode().lower().split()  # of bytes, these touch ASCII only
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.zeros(-(-n // 255) * 255, np.uint64)
    hashes[:n] = np.fromiter((digest(b" ".join(found[i : i + shingle_words]), 42) for i in range(n)), np.uint64, n)
    result = 0
    for bit in range(8):  # of every byte at once; 255 rows fit into a byte's count
        ones = ((hashes >> np.uint64(bit)) & _EACH_BYTE).reshape(-1, 255).sum(1).view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * ones > n).tolist():
            result |= 1 << (8 * byte + bit)
    return result


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def computed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="uint64").astype("int64")

    return docs.withColumn("fingerprint", computed("text"))


class BKTree:
    """Fingerprints in a tree whose edges carry Hamming distances."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The tree's values at most ``radius`` bits from ``value``."""
        values, children = self.values, self.children
        open_nodes = [0] if values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                yield values[node]
            edges = children[node]
            if len(edges) <= 2 * radius + 1:
                open_nodes.extend(child for edge, child in edges.items() if abs(edge - distance) <= radius)
            else:
                open_nodes.extend(edges[edge] for edge in range(distance - radius, distance + radius + 1) if edge in edges)

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        node, new = 0, len(self.values) - 1
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)


def _links(builds: list[tuple], queries: list[tuple], among: bool, radius: int) -> Iterator[tuple[int, int]]:
    tree, sets = BKTree(), Sets()
    for (value,) in builds:
        if among:
            yield from ((value, near) for near in tree.within(value, radius) if sets.join(value, near))
        tree.add(value)
    for (value,) in queries:
        yield from ((value, near) for near in tree.within(value, radius) if sets.join(value, near))


def _buckets(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(bucket, member): one bucket for each pair of blocks of bits."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)]
    return fingerprints.select(F.explode(F.array(*keys)).alias("bucket"), F.col("fingerprint").alias("member"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, block: int = BLOCK, key: str = "doc_id"
) -> DataFrame:
    """(key, fingerprint, group, component_id), a row for each row of ``docs``.

    ``component_id`` is the smallest ``key`` of the row's group. ``group`` is the
    group's smallest fingerprint, which tells groups apart even where keys repeat.
    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Rows with a null key belong to groups but never name one; a group of such
    rows alone has a null ``component_id``. An empty table gives no rows.
    """
    rows = materialize(with_fingerprint(docs.select(key, "text"), shingle_words).drop("text"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    found = link(shared(_buckets(distinct, max_bits)), lambda b, q, among: _links(b, q, among, max_bits), block)
    labels = components(found).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.drop("first").join(names, "group"), "fingerprint").select(key, "fingerprint", "group", "component_id")


def keep_one_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest ``key``.

    Rows that share a key are one document: they stay if any of them is its
    group's first, and of rows that also share their text one stays. Rows with
    a null key only lose such copies.
    """
    groups = group_near_duplicates(docs, key=key)
    copies = groups.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.col(key) == F.col("component_id")).alias("first"))
    return docs.join(copies.where("not first"), key, "left_anti").dropDuplicates([key, "text"]).select(docs.columns)


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
