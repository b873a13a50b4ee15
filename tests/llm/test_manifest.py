import hashlib
import random

import pytest
from pyspark.sql import functions as F

from petledger.llm.manifest import FIELDS, fold, leaf, proof_digest, with_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """The root of a list of digests, and the siblings of each on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a - a % 8 : a - a % 8 + 8]
            proofs[i] += run[: a % 8] + run[a % 8 + 1 :]
            at[i] = a // 8
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf_of(r)) for r in groups[lang])
        trees.append(([(k if known else None, x) for known, k, x in leaves], *climb([x for *_, x in leaves])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return sorted(
        (str(key), digest, subroot, root, h(*proof, *top))
        for (leaves, subroot, proofs), top in zip(trees, tops)
        for (key, digest), proof in zip(leaves, proofs)
    )


def rows_of(sizes, seed=0):
    rng = random.Random(seed)
    rows = [(rng.randrange(10**6), "web", lang, i, f"Text {i} é\n", "x", "y") for lang, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        rows_of({"en": 1}),
        rows_of({"en": 700, "de": 65, "fr": 9, "es": 8, "é": 1, None: 3}),
        rows_of({f"l{i}": 2 for i in range(20)}),
        rows_of({"en": 10}) + [(None, None, None, None, None, None, None)] * 3 + [(5, "", "en", 0, "", None, None)] * 11,
    ],
    ids=["one", "unequal", "many groups", "nulls and repeats"],
)
def test_manifest_matches_trees_built_by_hand(spark, rows):
    made = with_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = made.withColumns({"digest": proof_digest(F.col("proof")), "again": fold(F.col("leaf"), F.col("proof"))}).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["digest"]) for r in got) == expected(rows)
    assert all(r["again"] == r["root"] for r in got)


def test_altered_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(rows_of({"en": 30, "de": 3}), SCHEMA)
    altered = leaf([F.lower("text") if f == "text" else F.col(f) for f in FIELDS])
    made = with_proofs(docs.withColumn("altered", altered), keep=["doc_id", "altered"])
    assert made.where(fold(F.col("altered"), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    assert with_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
