"""Document fingerprints from closed syncmers.

A run of words is chosen when the smallest of its inner word pairs, by hash,
stands at either end of it. Whether a run is chosen depends on its own words
alone, so an edit elsewhere never moves the choice, and the chosen runs of two
texts can be matched place by place. How alike two texts are is the share of
all their chosen runs that they have in common, at the same distance from the
run before. A fingerprint is a short digest of the smallest hashes.

Words are the units, so that a whole text costs a few passes of built-in
functions. Scripts without spaces and very long words, such as encoded data,
are read by character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petledger.llm.text import let

#: Words in a run, and hashes kept in a fingerprint.
RUN = 6
KEPT = 32
#: A word of up to 24 characters, or one character of a longer word or of a script without spaces: Thai to Burmese, Khmer, Japanese and Chinese.
_SPACE = r"\x20\x09-\x0D"
_SINGLE = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
UNIT = f"[^{_SPACE}{_SINGLE}]{{1,24}}+(?![^{_SPACE}{_SINGLE}])|[^{_SPACE}]"


def _units(text: Column) -> Column:
    """A hash for each word or single character; none for a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), lambda x: F.xxhash64(x))


def anchors(text: Column) -> Column:
    """The chosen runs as an array of (place, hash), ``place`` being the number of the run's first unit."""
    return _chosen(_units(text))


def _chosen(units: Column) -> Column:

    def chosen(pairs: Column) -> Column:
        """``pairs``: a hash for each unit and the one after it."""

        def run(x: Column, i: Column) -> Column:
            last = F.get(pairs, i + RUN - 2)
            smallest = F.least(x, *[F.get(pairs, i + k) for k in range(1, RUN - 2)], last)
            return F.when((x == smallest) | (last == smallest), F.xxhash64(x, F.get(pairs, i + 2), last))

        hashes = F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - RUN + 1, F.lit(0))), run)
        placed = F.transform(hashes, lambda x, i: F.struct(i.alias("place"), x.alias("hash")))
        return F.filter(placed, lambda x: x["hash"].isNotNull())

    return let(units, lambda w: let(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))), chosen))


def sketch(text: Column) -> Column:
    """A hash for each of the text's chosen runs and its distance from the one before, without repeats.

    Distances tell where runs stand to each other and stay when a passage
    moves. Runs also reach over both ends of the text, so that the shortest texts
    have some. Null, empty and blank texts have an empty sketch. Equal texts
    have equal sketches.
    """

    def linked(runs: Column) -> Column:
        return F.transform(runs, lambda x, i: F.xxhash64(x["hash"], x["place"] - F.get(runs, i - 1)["place"]))

    edge = F.array_repeat(F.lit(0).cast("long"), RUN - 1)
    reached = let(_units(text), lambda u: F.when(F.size(u) > 0, F.concat(edge, u, edge)).otherwise(u))
    return let(_chosen(reached), lambda r: F.array_distinct(linked(r)))


def likeness(a: Column, b: Column) -> Column:
    """The share of runs that two sketches have in common, 0 to 1; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))


def as_text(sketched: Column) -> Column:
    """The fingerprint: the sketch's smallest hashes in hexadecimal, 16 digits for each."""
    return F.array_join(F.transform(F.slice(F.sort_array(sketched), 1, KEPT), lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
