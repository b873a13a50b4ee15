import random

from petledger.llm.urls import filter_urls


def test_rules_and_parts(spark):
    cases = {
        "http://a.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://net/": ("net", "/", "net/", "block"),
        "http://x.net": ("x.net", "", None, None), "http://planet/": ("planet", "/", None, None), "ftp://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/fr/?b": ("a.org", "/fr/", "org/fr/", "allow"), "http://É.org?a/fr/": ("É.org", "", None, None), "no scheme": ("", "", None, None),
        None: ("", "", None, None), "": ("", "", None, None), "://": ("", "", None, None), "a://b://c/": ("b:", "//c/", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "x")], "page_id long, url string, score string")
    got = filter_urls(pages).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        host, path, rule, verdict = cases[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert filter_urls(pages.limit(0)).count() == 0


def test_model_separates_held_out_urls(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choices(letters, k=7))
    rows = []
    for i in range(1500):
        good = i % 2 == 0
        name = word("abcdefgh" if good else "stuvwxyz")
        ruled = i % 3 > 0
        rows.append((i, f"http://{name}.site.{('ok' if good else 'bad') if ruled else 'com'}/a/", good))
    rules = {("ok", "/"): True, ("bad", "/"): False}
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), rules).where("rule is null").collect()
    right = sum((r["verdict"] == "allow") == r["good"] for r in got)
    assert right / len(got) > 0.95


def test_model_reads_the_whole_host_and_path(spark):
    rng = random.Random(7)
    word = lambda good: "".join(rng.choices("abcdefgh" if good else "stuvwxyz", k=7))
    rows = [(f"http://{word(i % 2 == 0)}.{'ok' if i % 2 == 0 else 'bad'}/{word(i % 2 == 0)}", None) for i in range(1000)]
    rows += [(f"http://{word(i % 2 == 0)}.com/{word(i % 2 == 0)}", i % 2 == 0) for i in range(200)]
    rules = {("ok", "/"): True, ("bad", "/"): False}
    got = filter_urls(spark.createDataFrame(rows, "url string, good boolean"), rules).where("rule is null").collect()
    assert len(got) == 200 and sum((r["verdict"] == "allow") == r["good"] for r in got) > 190
