import random

import pytest

from petledger.llm.shards import deal, owners, shard


@pytest.mark.parametrize("seed", range(5))
def test_every_document_gets_one_slot_and_loads_are_equal(seed):
    rng = random.Random(seed)
    arcs = 64
    counts = [rng.choice([0, 0, 1, 5, rng.randrange(400)]) for _ in range(arcs)]
    runs = deal(counts, owners(5, arcs, 4), 5)
    places, slots = [], {s: [] for s in range(5)}
    for arc, first, last, to, slot in runs:
        places += [(arc, i) for i in range(first, last)]
        slots[to] += range(slot, slot + last - first)
    assert sorted(places) == [(a, i) for a, n in enumerate(counts) for i in range(n)]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_in_spark(spark):
    rows = [(i, f"t{i}", 1) for i in range(3000)] + [(7, "t7", 1)] * 40 + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    got = shard(docs, 16).collect()
    assert sorted(str((r["doc_id"], r["text"])) for r in got) == sorted(str(r[:2]) for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    before = {r["doc_id"]: r["shard"] for r in got}
    moved = sum(before[r["doc_id"]] != r["shard"] for r in shard(docs, 17).collect())
    assert moved < len(rows) / 2  # nearly all would move if ids were divided by the number of shards
    assert shard(docs.limit(0), 16).count() == 0
