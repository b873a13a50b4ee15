import random

from petledger.llm.repeats import find_repeats, merged, remove_repeats


def prose(rng, n, language=""):
    return [f"{language}{rng.randrange(10**6)}é" for _ in range(n)]


def test_repeats_are_cut_and_others_left_alone(spark):
    rng = random.Random(4)
    passage, line = " ".join(prose(rng, 51)), prose(rng, 120)
    edited = list(line)
    edited[40] = edited[90] = "new"
    short = " ".join(prose(rng, 25))
    clean = {i: "\n".join(" ".join(prose(rng, 60)) for _ in range(3)) for i in range(20)}
    texts = dict(clean)
    for i in range(20, 32):  # inside other text
        texts[i] = " ".join(prose(rng, rng.randrange(1, 40))) + " " + passage + " " + " ".join(prose(rng, 30))
    texts[40] = " ".join(line) + "\nend"
    texts[41] = "start\n" + " ".join(edited)
    texts[42], texts[43] = f"{short}\na", f"{short}\nb"
    texts[50] = texts[51] = clean[0]
    texts[60], texts[61], texts[62] = None, "", " \n "
    rows = [(i, t, "x") for i, t in texts.items()] + [(3, clean[3], "x"), (None, passage, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(4)
    got = {r["doc_id"]: r["passages"] for r in merged(find_repeats(docs)).collect()}
    assert set(got) == {*range(21, 32), 41, 50, 51}
    assert all(x["kept_doc_id"] == 20 for i in range(21, 32) for x in got[i])
    assert [tuple(x) for x in got[41]] == [(6, len(texts[41]), 40)]
    assert [tuple(x) for x in got[50]][0][2] == 0
    left = remove_repeats(docs).collect()
    assert len(left) == len(rows) and remove_repeats(docs).columns == docs.columns
    for r in left:
        i, text = r["doc_id"], r["text"]
        if i is None or i not in got:
            assert text == (passage if i is None else texts[i])
        else:
            assert passage not in text and len(text) == len(texts[i]) - sum(x["end"] - x["start"] for x in got[i])
    assert find_repeats(docs.limit(0)).count() == 0


def test_large_groups_of_similar_lines_are_whole(spark):
    rng = random.Random(8)
    line = prose(rng, 100)
    rows = []
    for i in range(300):
        copy = list(line)
        copy[rng.randrange(100)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    got = merged(find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1, 300))


def test_edited_and_wrapped_passages_are_found(spark):
    rng = random.Random(12)
    wrapped = lambda words, n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    edit = lambda words, *at: ["new" if i in at else w for i, w in enumerate(words)]
    block, inner, short = prose(rng, 50), prose(rng, 400), prose(rng, 40)
    texts = {
        1: "one\n\n" + wrapped(block, 9) + "\n\ntwo",
        2: "three\n\n" + wrapped(edit(block, 25), 8) + "\n\nfour",
        3: " ".join(prose(rng, 70) + inner + prose(rng, 70)),
        4: " ".join(prose(rng, 90) + edit(inner, *range(40, 400, 80)) + prose(rng, 90)),
        5: wrapped(short, 6).replace("\n", "\n\n"),
        6: wrapped(short, 6).replace("\n", "\n\n"),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert all(left[i] == texts[i] for i in (1, 3, 5))
    assert left[2].split() == ["three", "four"] and left[6] == ""
    words = left[4].split()
    assert words[:90] == texts[4].split()[:90] and words[-90:] == texts[4].split()[-90:]
    assert words.count("new") <= 2
