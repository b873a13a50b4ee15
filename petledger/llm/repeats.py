"""Passages that documents repeat from each other.

Long lines, and blocks of short lines without a blank line between them, are
compared by similarity: MinHash signatures of their shingles are cut into
bands, paragraphs that share a band are compared by the exact Jaccard
similarity of their shingle sets, and similar ones form components. A text that
is short or has neither is one paragraph.

A passage copied into the middle of other text shares no line, so paragraphs
are also taken between anchors: places whose shingle hashes are the smallest
around them. Those depend on the words near them only, so a copied passage has
the same ones everywhere. Paragraphs of fixed length that start at an anchor
count as repeated when they are equal. Longer stretches from one anchor to
another may be edited in between: those with the same shingles at both ends
are compared by Jaccard similarity too.

The document with the smallest id keeps its copy; the others lose theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.buckets import Sets, link, shared
from petledger.llm.components import components
from petledger.llm.text import read_table
from petledger.operators.joins import materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Words of a paragraph, at least; a copied passage of ``MIN_WORDS + SPREAD - 1`` words is always found.
MIN_WORDS = 32
SPREAD = 20
#: Words from a stretch's first anchor to its last, at least; one edited word leaves it a similarity above 0.8.
STRETCH = 60
#: Bands of signature rows. Paragraphs of similarity 0.8 share one with a probability of 1 - (1 - 0.8 ** 3) ** 9 > 0.998.
BANDS, ROWS = 9, 3

_U = np.uint64
_BASE, _MIX = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9)
_SEEDS = np.arange(1, BANDS * ROWS + 1, dtype=_U) * _BASE
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _MIX
    return x ^ (x >> _U(29))


class _Powers:
    """Powers of the hash's base and of its inverse, as many as the longest text so far needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = (np.cumprod(np.r_[_U(1), np.full(2 * n, x)]) for x in (_BASE, _INVERSE))

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the values from each start to its end, the same wherever they stand."""
        self.reach(len(values) + 1)
        sums = np.r_[_U(0), np.cumsum(values * self.up[: len(values)])]
        return _mixed((sums[ends] - sums[starts]) * self.down[starts])


class Paragraphs:
    """A text's words as hashes, and its paragraphs."""

    def __init__(self, text: str, powers: _Powers) -> None:
        raw = np.frombuffer(text.encode().lower(), np.uint8)
        inside = np.r_[False, (raw != 32) & ((raw < 9) | (raw > 13)), False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        characters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
        self.start, self.end = characters[starts], characters[ends]
        self.line = np.r_[0, np.cumsum(raw == 10)][starts]
        self.powers = powers
        self.words = powers.spans(raw.astype(_U) + _U(1), starts, ends)
        places = np.arange(max(0, len(starts) - SHINGLE + 1))
        self.shingles = powers.spans(self.words, places, places + SHINGLE)
        self.lowest = np.zeros(0, int)
        if len(places) >= SPREAD:
            self.lowest = np.lib.stride_tricks.sliding_window_view(self.shingles, SPREAD).argmin(1) + places[: 1 - SPREAD]

    def _taken(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end in characters, and a hash of the words, of paragraphs from word ``first`` to before ``last``."""
        return self.start[first], self.end[last - 1], self.powers.spans(self.words, first, last).view(np.int64)

    def anchored(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paragraphs of ``MIN_WORDS`` words that start where the shingle hash is the smallest of ``SPREAD`` neighbours."""
        first = np.unique(self.lowest[: max(0, len(self.words) - MIN_WORDS - SPREAD + 2)])
        return self._taken(first, first + MIN_WORDS)

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of each long line and block of short lines, and the word after its last; of a short text also the whole."""
        n = len(self.words)
        if n < MIN_WORDS:
            return np.zeros(0, int), np.zeros(0, int)
        first = np.flatnonzero(np.r_[True, self.line[1:] != self.line[:-1]])
        long = np.diff(np.r_[first, n]) >= MIN_WORDS
        apart = np.diff(self.line[first]) > 1
        first = first[np.r_[True, apart | long[1:] | long[:-1]]]
        last = np.r_[first[1:], n]
        kept = last - first >= MIN_WORDS
        first, last = first[kept], last[kept]
        if not len(first) or (n < MIN_WORDS + SPREAD - 1 and last[0] - first[0] < n):
            first, last = np.r_[first, 0], np.r_[last, n]
        return first, last

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of each stretch, the smallest of its neighbours on both sides, and the word after its last."""
        anchors, times = np.unique(self.lowest, return_counts=True)
        first = anchors[times == SPREAD]
        to = np.searchsorted(anchors, first + STRETCH)
        whole = to < len(anchors)
        return first[whole], anchors[to[whole]] + SHINGLE

    def compared(self) -> tuple[np.ndarray, ...]:
        """Start, end and content of the paragraphs compared by similarity, their words' bounds, and how many are no stretches."""
        blocks, stretches = self.blocks(), self.stretches()
        first, last = (np.r_[a, b] for a, b in zip(blocks, stretches))
        start, end, content = self._taken(first, last)
        n = len(blocks[0])
        content[n:] ^= 1  # a stretch and a line of the same words have different buckets
        return start, end, content, first, last, n

    def buckets(self, first: np.ndarray, last: np.ndarray, n: int) -> list[np.ndarray]:
        """The keys under which each paragraph meets similar ones: bands, or a stretch's first and last shingle."""
        ends = _mixed(self.shingles[first[n:]] * _BASE + self.shingles[last[n:] - SHINGLE]).view(np.int64)
        return [*bands(self.shingles, first[:n], last[:n]), *ends[:, None]]


def bands(shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The MinHash band keys of paragraphs, a row each; ``first`` and ``last`` bound their words."""
    if not len(first):
        return np.zeros((0, BANDS), np.int64)
    edges = np.c_[first, last - SHINGLE + 1].ravel()
    padded = np.append(shingles, _U(2**64 - 1))
    keys = np.zeros((len(first), BANDS), _U)
    for i in range(BANDS * ROWS):
        lowest = np.minimum.reduceat(_mixed(padded ^ _SEEDS[i]), edges)[::2]
        keys[:, i // ROWS] = _mixed(keys[:, i // ROWS] * _BASE + lowest)
    return (keys + np.arange(BANDS, dtype=_U)).view(np.int64)


def _readable(text: str | None) -> bool:
    return bool(text) and len(text) >= 2 * MIN_WORDS - 1


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, content, buckets); paragraphs that must be equal have no buckets."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = _Powers()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, frames = batch.iloc[at : at + 500], []
                for doc, text in zip(part["doc_id"], part["text"]):
                    if not _readable(text):
                        continue
                    own = Paragraphs(text, powers)
                    start, end, content = own.anchored()
                    frames.append((np.full(len(start), doc), start, end, content, [None] * len(start)))
                    start, end, content, *bounds = own.compared()
                    frames.append((np.full(len(start), doc), start, end, content, own.buckets(*bounds)))
                columns = ["doc_id", "start", "end", "content", "buckets"]
                if frames:
                    yield pd.DataFrame({
                        c: np.concatenate(x) if i < 4 else [y for z in x for y in z] for i, (c, x) in enumerate(zip(columns, zip(*frames)))
                    })

    return (
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        .mapInPandas(read, "doc_id long, start int, end int, content long, buckets array<long>")
    )


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(member, shingles) for each paragraph in ``wanted`` (doc_id, content), read from the texts again.

    Few paragraphs share a bucket with another, so sets are not kept for all.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = _Powers()
        for batch in batches:
            found = []
            for text, contents in zip(batch["text"], batch["contents"]):
                if _readable(text):
                    own = Paragraphs(text, powers)
                    _, _, content, first, last, _ = own.compared()
                    for i in np.flatnonzero(np.isin(content, contents)):
                        found.append((content[i], np.unique(own.shingles[first[i] : last[i] - SHINGLE + 1].astype("<u4")).tobytes()))
            yield pd.DataFrame(found, columns=["member", "shingles"])

    asked = wanted.groupBy("doc_id").agg(F.collect_set("content").alias("contents"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(asked, "doc_id").select("text", "contents")
    return texts.mapInPandas(read, "member long, shingles binary").groupBy("member").agg(F.min("shingles").alias("shingles"))


def _similar(builds: list[tuple], queries: list[tuple], among: bool) -> Iterator[tuple[int, int]]:
    """Links between paragraphs whose shingle sets are similar, leaving out those that connect nothing new."""
    sets, seen = Sets(), []
    for own, rows in ((among, builds), (True, queries)):
        compared = seen if own and rows is builds else list(seen)
        for member, coded in rows:
            shingles = frozenset(np.frombuffer(coded, "<u4").tolist())
            if own:
                for other, others in compared:
                    both = min(len(shingles), len(others)), max(len(shingles), len(others))
                    if both[0] < SIMILARITY * both[1] or sets.root(member) == sets.root(other):
                        continue
                    common = len(shingles & others)
                    if common >= SIMILARITY * (sum(both) - common):
                        sets.join(member, other)
                        yield member, other
            if rows is builds:
                seen.append((member, shingles))


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, kept_doc_id): passages to remove, in code points, the end exclusive.

    Passages of one document may overlap. ``kept_doc_id`` is the document that
    keeps the passage. Rows with one id count as one document, which keeps its
    own repeats. Null, empty and short texts and rows with a null id have no
    passages, nor has an empty table.
    """
    found = materialize(paragraphs(docs), "paragraphs")
    anchored = found.where("buckets is null").select("doc_id", "start", "end", "content")
    compared = found.where("buckets is not null")

    equal = anchored.groupBy("content").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"))
    copied = anchored.join(equal.where("last > kept_doc_id").drop("last"), "content")

    distinct = materialize(
        compared.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("buckets").alias("buckets")),
        "distinct-paragraphs",
    )
    members = distinct.select(F.explode("buckets").alias("bucket"), F.col("content").alias("member"))
    colliding = materialize(shared(members), "candidates")
    wanted = distinct.join(colliding.select(F.col("member").alias("content")).distinct(), "content", "left_semi")
    sets = shingle_sets(docs, wanted.select(F.col("first").alias("doc_id"), "content"))
    labels = components(link(colliding.join(sets, "member").select("bucket", "n", "member", "shingles"), _similar, 2000))
    named = distinct.drop("buckets").join(labels.withColumnRenamed("node", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content")
    )
    groups = named.groupBy("component").agg(F.min("first").alias("kept_doc_id"), F.max("last").alias("end_doc"))
    repeated = named.join(groups.where("end_doc > kept_doc_id"), "component").select("content", "kept_doc_id")
    similar = compared.select("doc_id", "start", "end", "content").join(repeated, "content")

    columns = ["doc_id", "start", "end", "kept_doc_id"]
    return copied.select(columns).unionByName(similar.select(columns)).where("doc_id != kept_doc_id")


def merged(repeats: DataFrame) -> DataFrame:
    """(doc_id, passages): each document's passages as (start, end, kept_doc_id), overlapping ones joined."""
    sorted_spans = F.array_sort(F.collect_set(F.struct("start", "end", "kept_doc_id")))

    def add(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"), last["kept_doc_id"].alias("kept_doc_id"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (x["start"] <= last["end"]), joined).otherwise(F.concat(done, F.array(x)))

    kind = "array<struct<start:int,end:int,kept_doc_id:bigint>>"
    return repeats.groupBy("doc_id").agg(sorted_spans.alias("passages")).select(
        "doc_id", F.aggregate("passages", F.array().cast(kind), add).alias("passages")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document holds; other columns and all rows stay."""
    spans = merged(find_repeats(docs)).withColumnRenamed("doc_id", "_id").withColumnRenamed("passages", "_cut")
    starts = F.concat(F.array(F.lit(0)), F.transform("_cut", lambda x: x["end"]))
    ends = F.concat(F.transform("_cut", lambda x: x["start"]), F.array(F.length("text")))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a)), "")
    joined = docs.join(spans, docs["doc_id"] == spans["_id"], "left")
    return joined.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(rest)).select(docs.columns)


def documents_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, with those passages and who keeps them."""
    return merged(find_repeats(read_table(spark, folder, "documents").select("doc_id", "text")))
