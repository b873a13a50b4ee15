"""Byte-pair encoding of whole texts in batched numpy merge rounds, and decoding.

The words that a batch of texts brings new are laid into one flat array of
symbols. In each round every neighbouring pair is looked up by binary search
among the sorted keys of the vocabulary's merges, and every word merges its
pair of lowest rank. Encoded words are remembered, so frequent ones cost a
dictionary lookup. A word of thousands of letters would need about as many
rounds; it merges its pairs one by one from a heap instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from petledger.llm.text import read_table

_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBPE:
    """A tokenizer of lower-cased words with an end-of-word mark, read from its JSON file."""

    #: Characters of remembered text parts after which the memory starts anew.
    REMEMBERED = 10_000_000
    #: Characters beyond which a word is merged alone.
    LONG = 2_000

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as opened:
            told = json.load(opened)
        vocabulary, suffix = told["model"]["vocab"], told["model"]["end_of_word_suffix"]
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in told["model"]["merges"]]
        special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.width = max([*vocabulary.values(), *special.values()]) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[order]
        self.inner = np.array([vocabulary[x] for x in byte_symbols()], np.int64)
        self.last = np.array([vocabulary[x + suffix] for x in byte_symbols()], np.int64)
        self.special = {x: np.array([i], "<u4").tobytes() for x, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        pattern = told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word_pattern = regex.compile(pattern)
        self.normalizer = Tokenizer.from_file(file).normalizer
        self.splitter = Split(Regex(pattern), "removed", invert=True)
        self.tokens = [""] * self.width
        for token, i in [*vocabulary.items(), *special.items()]:
            self.tokens[i] = token
        self.known: dict[str, bytes] = {}
        self.size = 0

    def merge_long(self, word: str) -> bytes:
        """The ids of one word, merged pair by pair: lowest rank first, then leftmost."""
        coded = np.frombuffer(word.encode(), np.uint8)
        symbols = [*self.inner[coded[:-1]].tolist(), int(self.last[coded[-1]])]
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        merges = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

        def pair(at: int) -> tuple[int, int, int, int] | None:
            key = symbols[at] * self.width + symbols[after[at]] if at >= 0 and after[at] >= 0 else -1
            return (merges[key][0], at, key, merges[key][1]) if key in merges else None

        waiting = [found for found in map(pair, range(len(symbols))) if found]
        heapq.heapify(waiting)
        while waiting:
            rank, at, key, merged = heapq.heappop(waiting)
            if symbols[at] < 0 or pair(at) != (rank, at, key, merged):
                continue  # one of the two has merged with another symbol since
            gone = after[at]
            symbols[at], symbols[gone], after[at] = merged, -1, after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            for changed in (before[at], at):
                if found := pair(changed):
                    heapq.heappush(waiting, found)
        return np.array([x for x in symbols if x >= 0], "<u4").tobytes()

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word."""
        if not words:
            return []
        coded = [x.encode() for x in words]
        sizes = np.array([len(x) for x in coded])
        flat = np.frombuffer(b"".join(coded), np.uint8)
        symbols, word = self.inner[flat], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[flat[ends]]
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = np.append(symbols[:-1] * self.width + symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            within = np.append(word[:-1] == word[1:], False)
            rank = np.where((self.keys[at] == key) & within, self.ranks[at], _NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = lowest == _NO_RANK
            finished.append((word[over], symbols[over]))
            hit = (rank == lowest) & ~over
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            taken = np.flatnonzero(hit & ((place - run) % 2 == 0))  # of pairs that overlap, every other one
            symbols[taken] = self.merged[at[taken]]
            stay = ~over
            stay[taken + 1] = False
            symbols, word = symbols[stay], word[stay]
        word, symbols = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(word, kind="stable")
        ids, lengths = symbols[order].astype("<u4").tobytes(), 4 * np.bincount(word, minlength=len(words))
        stops = np.cumsum(lengths).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _words(self, part: str) -> Iterator[str]:
        """The words of a part without white space, special tokens included."""
        for i, piece in enumerate(self.special_pattern.split(part)):
            if i % 2:
                yield piece
            else:
                if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in set(piece)):
                    # Python and ``regex`` may know other characters than the tokenizer's own Unicode tables.
                    yield from (word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece)))
                    continue
                lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                yield from self.word_pattern.findall(lowered)

    def _learn(self, parts: Iterable[str]) -> None:
        split = {x: list(self._words(x)) for x in parts}
        new = list(dict.fromkeys(w for words in split.values() for w in words if w not in self.special))
        long = {w for w in new if len(w) > self.LONG}
        short = [w for w in new if w not in long]
        ids = dict(zip(short, self.merge(short))) | {w: self.merge_long(w) for w in long} | self.special
        self.known.update((x, b"".join(map(ids.__getitem__, words))) for x, words in split.items())
        self.size += sum(map(len, split))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and size < 1_000_000:
                size += len(texts[stop])
                stop += 1
            parts = [x.replace("\n", " ").split(" ") for x in texts[start:stop]]
            if self.size > self.REMEMBERED:
                self.known.clear()
                self.size = 0
            self._learn(set().union(*parts).difference(self.known))
            yield from (b"".join(map(self.known.__getitem__, x)) for x in parts)
            start = stop

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``tokens``: each text's ``ids`` and the text ``decoded`` from them.

    ``ids`` are little-endian unsigned 32-bit numbers. Null and empty texts
    have no ids and decode to an empty text. Rows are encoded one by one, so
    repeated rows and other columns stay as they are; an earlier ``tokens``
    column is replaced. ``tokenizer_file`` must be readable on every worker.
    """

    @F.pandas_udf("ids binary, decoded string")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = WordBPE(tokenizer_file)
        for texts in batches:
            ids = list(bpe.encode([x or "" for x in texts]))
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    return docs.withColumn("tokens", tokens("text"))


def documents_encoded(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    return coded.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
