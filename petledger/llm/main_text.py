"""The main text of web pages: the article without what surrounds it.

A linear-chain conditional random field labels the blocks of a page as part of
the article or not. It weighs the elements around a block, the shape of its
text and the label of the block before, and the best labels of the whole page
are found together. It learns from labelled pages on the driver, whose number
is a parameter; the pages of a table are read by tasks, each one alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.labelled_pages import MAIN, labelled_pages
from petledger.llm.page_blocks import Block, blocks
from petledger.llm.text import read_table


def features(block: Block, after_title: bool) -> list[str]:
    """What the model knows of a block."""
    size = len(block.text.split()).bit_length()
    linked = min(3, 4 * block.linked // len(block.text))
    shape = ["any", f"words {min(size, 7)}", f"linked {linked}", f"in {block.tag}", f"in {block.tag}, words {min(size, 4)}"]
    if block.text[-1] in ".!?…。":
        shape.append("sentence")
    if "©" in block.text:
        shape.append("©")
    if after_title:
        shape.append("after title")
    return [*shape, *sorted(block.around), *[f"near {mark}" for mark in block.near]]


def page_features(page: list[Block]) -> list[list[str]]:
    titled, out = False, []
    for block in page:
        titled = titled or block.tag == "h1"
        out.append(features(block, titled))
    return out


@dataclass
class PageModel:
    """The weight of each feature for the article, and of the labels (no, yes) of a block and the next."""

    weights: dict[str, float]
    steps: np.ndarray

    def labels(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        (oo, oi), (io, ii) = self.steps.tolist()
        outside = inside = 0.0
        back = []
        for i, found in enumerate(page_features(page)):
            score = sum(self.weights.get(f, 0.0) for f in found)
            if i:
                from_outside, from_inside = (inside + io > outside + oo), (inside + ii > outside + oi)
                back.append((from_outside, from_inside))
                outside, inside = max(outside + oo, inside + io), max(outside + oi, inside + ii)
            inside += score
        label, out = inside > outside, []
        for before in reversed(back):
            out.append(label)
            label = before[label]
        return [*out, label][::-1] if page else []

    def main_text(self, html: str | None) -> str:
        page = blocks(html or "", self.weights)
        return "\n\n".join(block.text for block, inside in zip(page, self.labels(page)) if inside)


def _posteriors(scores: np.ndarray, real: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities that blocks are in the article, and expected numbers of label pairs.

    ``scores`` holds the places of padded pages in rows and the pages in
    columns; ``real`` tells blocks from padding.
    """
    length, pages = scores.shape
    ahead, behind = np.zeros((2, length, 2, pages))
    ahead[0, 1] = scores[0]
    for t in range(1, length):
        for label in (0, 1):
            ahead[t, label] = np.logaddexp(ahead[t - 1, 0] + steps[0, label], ahead[t - 1, 1] + steps[1, label])
        ahead[t, 1] += scores[t]
    for t in range(length - 2, -1, -1):
        for label in (0, 1):
            after = np.logaddexp(steps[label, 0] + behind[t + 1, 0], steps[label, 1] + scores[t + 1] + behind[t + 1, 1])
            behind[t, label] = after * real[t + 1]
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    after = behind[1:].copy()
    after[:, 1] += scores[1:]
    pairs = [[(np.exp(ahead[:-1, a] + steps[a, b] + after[:, b] - total[1:]) * real[1:]).sum() for b in (0, 1)] for a in (0, 1)]
    return np.exp(both[:, 1] - total) * real, np.array(pairs)


def train(pages: list[str], rounds: int = 200, decay: float = 1e-5) -> PageModel:
    """A model of ``pages`` in which ``MAIN`` elements hold the articles, by gradient steps on the likelihood."""
    read = [page for page in map(blocks, pages) if page]
    labels = [[f"<{MAIN}>" in block.around for block in page] for page in read]
    found = [[[f for f in fs if MAIN not in f] for fs in page_features(page)] for page in read]
    names = sorted({f for page in found for fs in page for f in fs})
    place = {name: i for i, name in enumerate(names)}
    shape = (max(map(len, read)), len(read))
    real, truth = np.zeros((2, *shape), bool)
    given = np.zeros((*shape, len(names)), "float32")
    for p, page in enumerate(found):
        real[: len(page), p] = True
        truth[: len(page), p] = labels[p]
        for t, fs in enumerate(page):
            given[t, p, [place[f] for f in fs]] = 1
    rows = given[real]
    seen = np.array([[((truth[:-1] == a) & (truth[1:] == b) & real[1:]).sum() for b in (0, 1)] for a in (0, 1)])

    weights = np.zeros(len(names) + 4)
    mean, power = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scores = np.zeros(shape)
        scores[real] = rows @ weights[:-4]
        inside, pairs = _posteriors(scores, real, weights[-4:].reshape(2, 2))
        slope = np.concatenate([(truth - inside)[real] @ rows, (seen - pairs).ravel()]) / len(rows) - decay * weights
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope**2
        weights += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return PageModel(dict(zip(names, weights[:-4].tolist())), weights[-4:].reshape(2, 2))


def extract(pages: DataFrame, model: PageModel, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the HTML in ``column``, replacing an earlier column of that name.

    White space inside a block becomes one space, and an empty line separates
    blocks. The text is empty if the page is null, empty or without an article.
    """

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(model.main_text)

    return pages.withColumn("text", main_text(F.coalesce(F.col(column), F.lit(""))))


def pages_text(spark: SparkSession, folder: str, labelled: int = 800) -> DataFrame:
    """Every page's main text and its length, by a model of ``labelled`` pages."""
    pages = extract(read_table(spark, folder, "pages").select("page_id", "url", "html"), train(labelled_pages(labelled)))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
