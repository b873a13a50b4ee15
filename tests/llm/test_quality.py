import random
import re
from collections import Counter

from petledger.llm.quality import ablations, fails, judge


def plain(text):
    text = text or ""
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    many = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if many[x] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated)


def texts():
    rng = random.Random(3)
    out = [None, "", " \n\t", "one", "\n\na b\n a b\na b\r\na b", "### $$ %% | é|" * 9, "x " * 100, "a b c d e f g h " * 2]
    for n in (7, 8, 9, 60, 400):
        w = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 4) for _ in range(n)]
        out += [" ".join(w), " ".join(w), " ".join(w + ["é"] + w[: n // 2] + w), "\n".join(w + w)]
    return out


def test_measurements_equal_plain_counts(spark):
    rows = list(enumerate(texts())) + [(1, ""), (None, "a")]
    docs = spark.createDataFrame([(i, t, "odd") for i, t in rows], "doc_id long, text string, n_words string")
    got = judge(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(str((r["doc_id"], tuple(r[n] for n in names))) for r in got) == sorted(str((i, plain(t))) for i, t in rows)


def test_policies_and_ablations_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good), (2, "few"), (3, "$$$ " * 9), (4, good.upper()), (5, None)], "doc_id long, text string")
    ledger = judge(docs)
    kept = {r["doc_id"]: not r["f"] for r in ledger.select("doc_id", fails("standard").alias("f")).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: False}
    costs = {r["rule"]: (r["failed"], r["only"]) for r in ablations(ledger, "standard").collect()}
    assert costs["few_words"] == (3, 2) and costs["shouting"] == (1, 1) and costs["many_symbols"] == (1, 0)
    assert judge(docs.limit(0)).count() == 0
