import random

from pyspark.sql import functions as F

from petledger.llm.syncmers import RUN, anchors, likeness, sketch


def test_runs_are_chosen_by_their_own_words(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(500)}" for _ in range(400)]
    shifted = ["new", "start"] + words[:200] + ["edit"] + words[200:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "\n".join(shifted))], "doc_id long, text string")
    one, two = ({(x["place"], x["hash"]) for x in r["a"]} for r in docs.orderBy("doc_id").select(anchors(F.col("text")).alias("a")).collect())
    assert len(words) / 4 < len(one) < len(words) * 0.7
    untouched = {(p, h) for p, h in one if p + RUN <= 200}
    assert {(p + 2, h) for p, h in untouched} <= two
    assert {(p + 3, h) for p, h in one if p >= 200} <= two


def test_likeness_follows_what_texts_share(spark):
    rng = random.Random(10)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    a = prose(1500)
    texts = [a, a, a[: len(a) // 2] + prose(750), prose(1500), None, "", " ", "one", "one"]
    pairs = [(texts[i], texts[j]) for i, j in [(0, 1), (0, 2), (0, 3), (4, 5), (5, 6), (7, 8), (4, 7), (0, 7)]]
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    got = [r[0] for r in docs.orderBy("i").select(likeness(sketch(F.col("a")), sketch(F.col("b")))).collect()]
    assert got[0] == 1 and 0.1 < got[1] < 0.65 and got[2] == 0 and got[3:] == [1, 1, 1, 0, 0]


def test_long_texts_show_a_shared_passage_and_a_single_edit(spark):
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, a = prose(300), prose(5000)
    edited = a[:2500] + ["new"] + a[2501:]
    pairs = [(a + passage + prose(4700), prose(3000) + passage + prose(6700)), (a, edited)]
    docs = spark.createDataFrame([(i, *(" ".join(x) for x in p)) for i, p in enumerate(pairs)], "i long, a string, b string")
    got = [r[0] for r in docs.orderBy("i").select(likeness(sketch(F.col("a")), sketch(F.col("b")))).collect()]
    assert 0.005 < got[0] < 0.03 and 0.99 < got[1] < 1


def test_texts_without_spaces_and_short_ones_are_compared_in_part(spark):
    rng = random.Random(13)
    made = lambda letters, n: "".join(chr(rng.choice(letters)) for _ in range(n))  # made-up text
    pairs = []
    for letters in (range(0x4E00, 0x5E00), range(0x0E01, 0x0E2F), range(65, 91)):
        half = made(letters, 300)
        pairs.append((half + made(letters, 300), half + made(letters, 300)))
    pairs.append(("one two three four", "one two five six"))
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    got = [r[0] for r in docs.orderBy("i").select(likeness(sketch(F.col("a")), sketch(F.col("b")))).collect()]
    assert all(0.2 < x < 0.5 for x in got[:3]) and 0 < got[3] < 1
