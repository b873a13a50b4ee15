"""HTML split into blocks of text, each with the elements that hold it.

A block is a run of text that no block element interrupts. Unclosed and
misplaced tags are read the way browsers do where it matters for the text. The
time is linear in the length of a page, however it is nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?/](?![a-zA-Z])[^>]*>? | <(!)[a-zA-Z][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)""",
    re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "select", "iframe", "noembed", "noframes"}
#: Elements that tell their purpose without a class or id.
TELLING = {"<article>", "<aside>", "<footer>", "<form>", "<header>", "<main>", "<nav>", "<section>"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)


class Block(NamedTuple):
    """A block's text, innermost block element, marks of all elements around it and of the closest telling one, and characters in links."""

    text: str
    tag: str
    around: frozenset[str]
    near: tuple[str, ...]
    linked: int


def marks(tag: str, attributes: str) -> list[str]:
    """What tells an element's purpose: its tag, and the words (and their beginnings) of its class, id and role."""
    found = {f"<{tag}>"}
    for values in _NAMES.findall(attributes):
        for word in map(str.lower, _PARTS.findall("".join(values))):
            found |= {word, f"{word[:5]}-"} if len(word) > 4 else {word}
    return sorted(found)


def blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """The page's blocks in order; with ``known``, other marks are left out of ``around``."""
    out: list[Block] = []
    stack: list[tuple[str, list[str]]] = [("body", [])]
    names, around = Counter(["body"]), Counter()
    telling: list[tuple[int, tuple[str, ...]]] = [(0, ())]
    text: list[str] = []
    linked = 0

    def close(tag: str) -> None:
        while names[tag]:
            if telling[-1][0] == len(stack):
                telling.pop()
            name, given = stack.pop()
            names[name] -= 1
            around.subtract(given)
            for mark in given:
                if not around[mark]:
                    del around[mark]
            if name == tag:
                return

    def finish() -> None:
        nonlocal linked
        if line := " ".join("".join(text).split()):
            tag = next((name for name, _ in reversed(stack[-8:]) if name not in INLINE), "div")
            out.append(Block(line, tag, frozenset(around), telling[-1][1], linked))
        text.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        plain = html.unescape(page[at : tag.start() if tag else len(page)])
        text.append(plain)
        linked += len(plain) if names["a"] else 0
        if not tag:
            break
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name not in INLINE and name != "br":
            finish()
        if tag[2]:
            close(name)
        elif name == "br":
            text.append("\n")
        elif name in HIDDEN:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name not in INLINE and names["p"]:
                close("p")
            given = [m for m in marks(name, tag[4]) if known is None or m in known]
            stack.append((name, given))
            if len(given) > 1 or not TELLING.isdisjoint(given):
                telling.append((len(stack), tuple(given)))
            names[name] += 1
            around.update(given)
    finish()
    return out
