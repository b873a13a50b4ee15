"""A Merkle manifest: one digest for a dataset, and for every row a short proof that it belongs to it.

Rows are the leaves of one tree for each group (say, a language), in the order
of a key. While a tree has several nodes, every ``FANOUT`` consecutive ones
become the digest of their digests. The trees' roots, ordered by group, are the
leaves of the tree whose root stands for the dataset. Whoever knows that root
can check a row against its proof alone, without the other rows.

A node's place tells the places of its siblings. Each level is an equijoin: a
node is sent to its siblings' places and meets them there, and the first node
of each run then writes the parent. Keys are unique, so a group that holds most
rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petledger.operators.joins import known_rows, lookup_join, materialize, number_rows

#: Nodes that become one parent.
FANOUT = 8
#: The fields of a document that its leaf covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_STEPS = "array<struct<left:binary,right:binary>>"


def leaf(fields: list[Column]) -> Column:
    """The sha256 of ``fields`` in lowercase hex: '-' for a null, else its length in bytes, ':' and its text."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: the dataset's only if both are genuine."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """The sha256 of all sibling digests of a proof, as hex text from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, n, digest) with the joined digests of their siblings to the left and right."""
    first = F.col("at") - F.col("at") % FANOUT
    places = F.sequence(first, F.least(first + FANOUT, F.col("n")) - 1)
    sent = nodes.select("tree", F.explode(F.array_remove(places, F.col("at"))).alias("at"), F.col("at").alias("_from"), F.col("digest").alias("_digest"))
    met = nodes.join(sent, ["tree", "at"], "left").groupBy("tree", "at").agg(
        F.first("n").alias("n"),
        F.first("digest").alias("digest"),
        F.sort_array(F.collect_list(F.when(F.col("_from").isNotNull(), F.struct("_from", "_digest")))).alias("_met"),
    )

    def joined(side: Column) -> Column:
        return F.aggregate(side, F.lit(b""), lambda all_, one: F.concat(all_, one["_digest"]))

    return met.select(
        "tree", "at", "n", "digest",
        joined(F.filter("_met", lambda one: one["_from"] < F.col("at"))).alias("left"),
        joined(F.filter("_met", lambda one: one["_from"] > F.col("at"))).alias("right"),
    )


def proofs(leaves: DataFrame) -> DataFrame:
    """(tree, at, root, proof) for ``leaves`` (tree, at, n, digest): place ``at`` of the tree's ``n``, from 0.

    The proof lists the siblings' digests level by level, from the leaf up. A
    lone leaf is its tree's root and has an empty proof.
    """
    nodes, levels = leaves, []
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level = materialize(_with_siblings(nodes.where("n > 1")), "manifest-level")
        levels.append((level, nodes.where("n = 1")))
        parent = F.unhex(F.sha2(_hex(F.concat("digest", "right")), 256))
        nodes = level.where(F.col("at") % FANOUT == 0).select(
            "tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), parent.alias("digest")
        )
        most = -(-most // FANOUT)

    def finished(roots: DataFrame) -> DataFrame:
        return roots.select("tree", "at", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("proof"))

    paths = finished(nodes)
    for level, roots in reversed(levels):
        above = paths.select("tree", F.col("at").alias("_up"), "root", F.col("proof").alias("_rest"))
        below = level.withColumn("_up", F.floor(F.col("at") / FANOUT)).join(above, ["tree", "_up"])
        steps = F.concat(F.array(F.struct("left", "right")), F.col("_rest"))
        paths = below.select("tree", "at", "root", steps.alias("proof")).unionByName(finished(roots))
    return paths


def with_proofs(
    docs: DataFrame, fields: list[str] = FIELDS, group: str = "lang", order: str = "doc_id", keep: list[str] | None = None
) -> DataFrame:
    """The ``keep`` columns of every row (``order`` unless given) with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``subroot`` is the root of the row's group, ``root`` that of the dataset;
    :func:`fold` leads from the leaf and the proof to it. Null groups and keys
    come first and count like others; rows with equal keys are ordered by
    their leaves, so equal rows are interchangeable. An empty table gives no
    rows. Columns of ``docs`` named like the new ones can be fields, but are
    not kept.
    """
    kept = [c for c in (keep or [order]) if c not in ("leaf", "subroot", "root", "proof")]
    leaves = docs.select(
        F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(order).alias("key"),
        F.unhex(leaf([F.col(f) for f in fields])).alias("digest"),
    )
    numbered = number_rows(materialize(leaves, "manifest-leaves"), ["group", "key", "digest"], "_place", 0)
    groups = materialize(numbered.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("_first")), "manifest-groups")
    trees = number_rows(groups, ["group"], "tree", 0)
    placed = lookup_join(numbered, trees, ["group"], "inner", null_safe=True).withColumn("at", F.col("_place") - F.col("_first"))
    paths = materialize(proofs(placed.select("tree", "at", "n", "digest")), "manifest-proofs")

    subroots = paths.where("at = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(known_rows(groups)).cast("long").alias("n"), F.col("root").alias("digest")
    )
    top = proofs(subroots).select(F.col("at").alias("tree"), F.col("root").alias("_top"), F.col("proof").alias("_rest"))
    rows = placed.select("row", "digest", "tree", "at").join(paths, ["tree", "at"])
    return lookup_join(rows, materialize(top, "manifest-top"), ["tree"], "inner").select(
        "row.*", _hex(F.col("digest")).alias("leaf"), _hex(F.col("root")).alias("subroot"), _hex(F.col("_top")).alias("root"),
        F.concat("proof", "_rest").alias("proof"),
    )
