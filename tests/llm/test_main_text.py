import itertools
import time

import numpy as np
import pytest

from petledger.llm.labelled_pages import MAIN, labelled_pages
from petledger.llm.main_text import PageModel, _posteriors, extract, page_features, train
from petledger.llm.page_blocks import blocks


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def texts(page):
    return [b.text for b in blocks(page)]


def test_blocks_follow_the_markup():
    assert texts("<p>a&amp;b <b>c\n\t d<br>e<p>f&nbsp;g</p>h") == ["a&b c d e", "f g", "h"]
    assert texts('<div title="a > b">x</div><!-- <p>no</p> --><script>"</p>no"</script><style>no</style>y') == ["x", "y"]
    assert texts("<title>no</title></p></x>1 < 2 & 3 <") == ["1 < 2 & 3 <"]
    assert texts("a<!-- open") == ["a"] and texts("a<script>open") == ["a"] and texts('a<b title="open') == ["a"]
    assert texts("") == texts(" \n<p></p>") == []
    inner, after = blocks('<div class="sideBar main_nav" id=top><p>x</div>y')
    assert {"<div>", "<p>", "side", "bar", "main", "nav", "top"} <= inner.around and not after.around
    assert blocks('<a href="x">ab</a> cd')[0].linked == 2


def test_time_is_linear_in_hard_pages():
    for page in ("<div class=a>x" * 40_000, "<p>x" * 100_000, '<a "' * 100_000, "<!--" * 100_000, "<" * 400_000, "<a = " * 100_000, "&amp" * 100_000):
        start = time.time()
        blocks(page, {"a"})
        assert time.time() - start < 10


def test_labels_and_probabilities_match_all_labelings():
    rng = np.random.default_rng(3)
    page = blocks("<h1>a b</h1><p>c. d. e.</p><li><a>f</a></li><p>g</p>h © i")
    found = page_features(page)
    names = sorted({f for fs in found for f in fs})
    for _ in range(30):
        model = PageModel(dict(zip(names, rng.normal(size=len(names)).tolist())), rng.normal(size=(2, 2)))
        scores = np.array([sum(model.weights[f] for f in fs) for fs in found])
        ways = list(itertools.product((0, 1), repeat=len(page)))
        sums = np.array([scores @ way + sum(model.steps[a, b] for a, b in zip(way, way[1:])) for way in ways])
        assert tuple(map(int, model.labels(page))) == ways[int(sums.argmax())]
        shares = np.exp(sums) / np.exp(sums).sum()
        padded = np.pad(scores, (0, 2))[:, None]
        inside, pairs = _posteriors(padded, np.arange(len(padded))[:, None] < len(page), model.steps)
        assert np.allclose(inside[: len(page), 0], shares @ np.array(ways)) and not inside[len(page) :].any()
        counts = [[sum((a, b) == pair for pair in zip(way, way[1:])) for a in (0, 1) for b in (0, 1)] for way in ways]
        assert np.allclose(pairs.ravel(), shares @ np.array(counts))


def test_held_out_pages(model):
    right = total = 0
    for page in labelled_pages(300, seed=11):
        found = blocks(page, model.weights.keys() | {f"<{MAIN}>"})
        truth = [f"<{MAIN}>" in b.around for b in found]
        got = model.labels([b._replace(around=b.around - {f"<{MAIN}>"}) for b in found])
        right += sum(a == b for a, b in zip(got, truth))
        total += len(found)
    assert right / total > 0.99


def test_a_page_of_another_make(model):
    # Made up for the test, with names and an order of parts that no labelled page has.
    page = """<html><head><title>T</title></head><body class="single blog"><div id="cookie-banner">We use cookies. Agree?</div>
    <header class="top"><a href="/">Daily</a></header><div class="layout"><div class="column"><div class="article__content">
    <h1>Frogs return</h1><p>Frogs are back in the <a href="/p">old pond</a>, the town says.</p><p>Why?</p>
    <div class="ad-container">Buy boots now.</div><p>Nobody knows yet &ndash; but they sing.</p></div>
    <div class="comments-area"><p>I like frogs very much, thank you.</p></div></div>
    <aside class="right-sidebar"><p>Most read: the mayor's new hat.</p></aside></div><footer>&copy; Daily</footer></body></html>"""
    assert model.main_text(page).split("\n\n") == [
        "Frogs return", "Frogs are back in the old pond, the town says.", "Why?", "Nobody knows yet – but they sing.",
    ]


def test_extraction_in_spark(spark, model):
    rows = [(1, "<nav><a>x</a></nav><article><h1>A</h1><p>b c.</article>", "old"), (1, None, None), (None, "", None), (2, "<nav>x</nav>", "")]
    rows.append((3, "<article>" + "<p>long text. " * 50_000, None))
    got = [r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()]
    assert got[:4] == ["A\n\nb c.", "", "", ""] and got[4] == "\n\n".join(["long text."] * 50_000)
    assert extract(spark.createDataFrame([], "html string"), model).collect() == []
