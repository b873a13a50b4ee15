"""Labelled pages that the extraction model learns from.

The pages are put together from hand-labelled parts, as publishing systems
write them: an article, which may hold parts that do not belong to it, and
other parts before and after it. Their words are made up, since the model
knows none; it learns from markup and from the shape of texts.
"""

from __future__ import annotations

import random
import re

#: Marks what belongs to the article; not an element of real pages.
MAIN = "x-main"

#: Where articles stand: {main} is the article's text.
ARTICLES = """
<article>{main}</article>
<article>{main}{within}{main}</article>
<article class="post hentry"><div class="entry-content">{main}{within}</div></article>
<article class="article"><header>{title}</header><div class="article-body">{main}{within}{main}</div></article>
<main>{main}</main>
<main id="main-content"><article>{title}{main}</article>{within}</main>
<main role="main">{title}<section class="story-body">{main}</section>{within}</main>
<div id="content">{title}{main}{within}</div>
<div class="content">{main}</div>
<div class="post">{title}<div class="post-body">{main}</div>{within}</div>
<div class="page-content"><div class="text">{main}</div></div>
<div itemprop="articleBody">{main}{within}{main}</div>
<section class="article-text">{title}{main}</section>
<div id="mw-content-text">{main}</div>
<div id="bodyContent">{title}{main}</div>
<table><tr><td>{title}{main}</td></tr></table>
<div>{title}{main}</div>
<div class="wrapper"><div class="container"><div class="row"><div class="col main">{title}{main}</div></div></div></div>
{title}{main}
""".strip().splitlines()

#: What an article's text is made of.
TEXTS = """
<p>{text}</p>
<p>{text}</p><p>{text}</p><p>{text}</p>
<p>{word}</p>
<p>{text}<p>{text}
<p><b>{text}<br><p>{text}</p>
<p>{text} <a href="/x">{few}</a> {text}</p>
<h2>{few}</h2><p>{text}</p>
<h3>{few}</h3><p>{text}</p>
<ul><li>{few}</li><li>{text}</li><li>{few}</li></ul><p>{text}</p>
<ol><li>{text}</li><li>{text}</li></ol>
<blockquote>{text}</blockquote><p>{text}</p>
<blockquote><p>{text}</p></blockquote>
<pre>{text}</pre><p>{text}</p>
<div>{text}</div>
<div><p>{text}</p></div>
<table><tr><th>{word}</th><td>{few}</td></tr></table><p>{text}</p>
{text}<br><br>{text}
""".strip().splitlines()

#: Parts that also stand inside articles without belonging to them.
WITHIN = """
<div class="ad">{few}</div>
<div class="ad">{text}</div>
<div class="ads">{text}</div>
<div class="advert">{few}</div>
<div class="advertisement"><p>{text}</p></div>
<aside class="ad-slot">{text}</aside>
<div id="google-ads"><a href="/x">{few}</a></div>
<div class="sponsored"><h4>{few}</h4><p>{text}</p></div>
<div class="sponsor">{text}</div>
<div class="promo banner"><p>{text}</p></div>
<aside><p>{text}</p></aside>
<aside><h3>{few}</h3><ul><li><a href="/x">{few}</a></li><li><a href="/x">{few}</a></li></ul></aside>
<aside class="related"><h3>{few}</h3><p>{text}</p></aside>
<div class="related-posts"><h3>{few}</h3><ul><li><a href="/x">{few}</a></li></ul></div>
<div class="share-buttons"><a href="/x">{word}</a> <a href="/x">{word}</a></div>
<ul class="social"><li><a href="/x">{word}</a></li></ul>
<form class="newsletter"><p>{text}</p><label>{few}</label><input name="q"><button>{word}</button></form>
<form action="/subscribe"><h4>{few}</h4><label>{word} <input name="q"></label></form>
<form><p>{text}</p><button>{word}</button></form>
<div class="newsletter-signup"><p>{text}</p></div>
<section id="comments"><h2>{few}</h2><p>{text}</p><p>{text}</p></section>
<section class="comments"><article class="comment"><p>{text}</p></article><article class="comment"><p>{word}</p></article></section>
<div id="comments"><h3>{few}</h3><div class="comment"><b>{word}</b><p>{text}</p></div><div class="comment"><p>{text}</p></div></div>
<ol class="comment-list"><li class="comment"><div class="comment-body"><p>{text}</p></div></li><li><p>{text}</p></li></ol>
<div class="user-comments"><p>{text}</p></div>
<div class="reader-comment">{text}</div>
<section class="responses replies"><div class="reply"><p>{text}</p></div></section>
<div id="disqus_thread"><p>{text}</p></div>
<div class="discussion"><p>{text}</p></div>
<div class="feedback reviews"><p>{text}</p></div>
<nav class="pagination"><a href="/x">{word}</a> <a href="/x">{word}</a></nav>
<div class="tags"><a href="/x">{word}</a> <a href="/x">{word}</a></div>
<footer><p>{text}</p></footer>
<footer>{few}</footer>
<div class="notice">{text}</div>
""".strip().splitlines()

#: Parts that stand before or after the article.
OUTSIDE = """
<nav><ul><li><a href="/x">{word}</a></li><li><a href="/x">{word}</a></li><li><a href="/x">{word}</a></li></ul></nav>
<nav><a href="/x">{word}</a> <a href="/x">{few}</a></nav>
<nav class="breadcrumb"><a href="/x">{word}</a> &gt; {few}</nav>
<ul class="menu"><li><a href="/x">{word}</a></li><li><a href="/x">{few}</a></li></ul>
<ul><li><a href="/x">{word}</a></li><li><a href="/x">{word}</a></li><li><a href="/x">{few}</a></li></ul>
<div id="menu"><a href="/x">{word}</a> | <a href="/x">{word}</a></div>
<div class="navbar navigation"><span>{word}</span><a href="/x">{word}</a></div>
<div role="navigation"><p>{few}</p><a href="/x">{word}</a></div>
<div class="breadcrumbs">{word} / {few}</div>
<header><h1>{few}</h1><p>{few}</p></header>
<header><a href="/x">{few}</a></header>
<header class="site-header"><div class="logo">{word}</div><p>{text}</p></header>
<div id="header"><h1><a href="/x">{few}</a></h1><p>{few}</p></div>
<div class="masthead">{few}</div>
<div role="banner">{few}</div>
<div class="top-bar">{few}</div>
<aside class="sidebar"><h3>{few}</h3><p>{text}</p></aside>
<aside id="sidebar"><ul><li><a href="/x">{few}</a></li></ul><p>{text}</p></aside>
<div class="sidebar"><h3>{few}</h3><p>{text}</p><p>{text}</p></div>
<div id="side"><div class="widget"><h4>{few}</h4><p>{text}</p></div></div>
<div class="widget-area"><div class="widget">{text}</div></div>
<div role="complementary"><p>{text}</p></div>
<div class="cookie-notice"><p>{text}</p><button>{word}</button></div>
<div id="cookies">{text} <a href="/x">{few}</a></div>
<div class="consent gdpr"><p>{text}</p></div>
<div class="privacy-banner">{text}</div>
<div class="notice"><p>{text}</p></div>
<div class="notification alert" role="alert">{text}</div>
<div role="dialog" class="modal popup"><p>{text}</p><button>{word}</button></div>
<div class="disclaimer">{text}</div>
<div class="login"><form><label>{word}</label><input><p>{text}</p></form></div>
<form class="search" role="search"><label>{few}</label><input><button>{word}</button></form>
<button>{word}</button>
<footer>&copy; {few} &middot; {text}</footer>
<footer>&copy; {few}</footer>
<footer><p>{text}</p><ul><li><a href="/x">{few}</a></li></ul></footer>
<footer class="site-footer"><div>{text}</div></footer>
<div id="footer"><p>&copy; {few}</p><p>{text}</p></div>
<div class="footer">{few}</div>
<div class="copyright legal">{text}</div>
<div role="contentinfo">{text}</div>
<p class="copyright">&copy; {few}</p>
""".strip().splitlines()

#: Words that class names carry without a meaning for the text.
NEUTRAL = ["", "", "", "-container", "-wrapper", "-inner", "-box", "-block", "-area", "-section", "-item", "-list", " clearfix", " row"]

TITLES = ["<h1>{few}</h1>", '<h1 class="title">{few}</h1>', '<h1 class="entry-title">{few}</h1>', "<h1>{text}</h1>", "<h2>{few}</h2>"]


def labelled_pages(count: int = 800, seed: int = 7) -> list[str]:
    """``count`` pages, the same for a seed, in which ``MAIN`` elements hold what belongs to the article."""
    rng = random.Random(seed)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(n))

    def text() -> str:
        sentences = [words(min(40, int(rng.lognormvariate(2, 0.9)) + 1)).capitalize() for _ in range(rng.choice([1, 1, 2, 3, 6]))]
        return ". ".join(sentences) + rng.choice([".", ".", ".", "?", "!", ""])

    def several(parts: list[str], least: int, most: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(least, most)))

    def labelled(markup: str) -> str:
        return f"<{MAIN}>{markup}</{MAIN}>"

    fill = {
        "{main}": lambda: labelled((rng.choice(TITLES) if rng.random() < 0.3 else "") + several(TEXTS, 1, 6)),
        "{title}": lambda: labelled(rng.choice(TITLES)),
        "{within}": lambda: several(WITHIN, 0, 2),
        "{text}": text,
        "{few}": lambda: words(rng.randint(1, 7)).capitalize() + rng.choice(["", "", "."]),
        "{word}": lambda: words(1) + rng.choice(["", "", ".", ","]),
    }

    def filled(markup: str) -> str:
        while "{" in markup:
            markup = re.sub(r"\{\w+\}", lambda place: fill[place[0]](), markup)
        return re.sub(r'class="[\w-]+', lambda name: name[0] + rng.choice(NEUTRAL), markup)

    others = OUTSIDE + WITHIN
    return [filled(several(others, 0, 5) + rng.choice(ARTICLES) + several(others, 0, 5)) for _ in range(count)]
