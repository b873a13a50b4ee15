import random

import pytest
import xxhash

from petledger.llm.buckets import Sets
from petledger.llm.components import components
from petledger.llm.simhash import BKTree, fingerprint, group_near_duplicates


def plain_fingerprint(text, k):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    w = [x for x in w if x]
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + k]).encode(), 42) for i in range(max(1, len(w) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(values, radius):
    sets = Sets()
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= radius:
                sets.join(a, b)
    return {v: sets.root(v) for v in values}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É a b É a\tc", "a b c " * 400])
def test_fingerprint_is_a_majority_vote(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_tree_finds_everything_within_the_radius():
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = list({b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(20)})
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in values:
        assert sorted(tree.within(v, 2)) == sorted(x for x in values if (x ^ v).bit_count() <= 2)


def texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(200)]
    out = [None, "", " ", "alone", "alone", "ALONE"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("block", [20_000, 4])
def test_groups_equal_those_of_all_pairs(spark, block):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(3, "alone", "x"), (None, "alone", "x"), (None, "zzz yyy", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = group_near_duplicates(docs, block=block).collect()
    assert len(got) == len(rows)
    expected = plain_groups(list({plain_fingerprint(t, 3) for _, t, _ in rows}), 2)
    first = {}
    for i, t, _ in rows:
        root = expected[plain_fingerprint(t, 3)]
        first[root] = min((x for x in (first.get(root), i) if x is not None), default=None)
    wanted = sorted((str(i), str(first[expected[plain_fingerprint(t, 3)]])) for i, t, _ in rows)
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == wanted
    assert len({c for _, c in wanted}) < len(rows)


def test_no_documents(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (7, 6), (1, 2)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
