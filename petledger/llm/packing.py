"""Packing token sequences by harmonic classes.

A piece of n tokens belongs to class k when k such pieces fit into one
sequence, but not k + 1; a sequence of class k takes exactly k pieces. So a
worker needs only one open sequence per class and knows nothing of the others:
documents are packed where they are read, without a shuffle. A piece that
would leave too much of its share of the sequence empty is cut to the share of
the next class. What is left in open sequences when a worker's documents end
is laid end to end, so each worker pads one sequence beyond the small losses
within the classes.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text import read_table
from petledger.llm.word_bpe import byte_symbols

#: The tokenizer's file in the folder of tokenizers.
TOKENIZER = "byte_bpe_50k.json"
#: How the tokenizer splits texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROOM = 2048
END_ID = 1
ID_BYTES = 4


class Encoder:
    """A byte-level tokenizer's ids as little-endian 32-bit numbers, remembered by space-separated part.

    The tokenizer always starts a new word at a single space before a
    character that is no space, so a text's ids are those of its parts.
    """

    #: Characters of remembered parts after which the memory starts anew.
    REMEMBERED = 20_000_000

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as opened:
            told = json.load(opened)
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        code = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(code.__getitem__, x)): i for x, i in told["model"]["vocab"].items() if x not in self.special}
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, text: str) -> bytes:
        if any(x in text for x in self.special):
            ids = self.coder.encode(text, allowed_special="all")
        else:
            ids = self.coder.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        first, *parts = re.split(r" (?=\S)", text) if re.search(r" \s", text) else text.split(" ")
        known = self.known
        if new := [x for x in dict.fromkeys(parts) if x not in known]:
            if self.size > self.REMEMBERED:
                known.clear()
                self.size, new = 0, list(dict.fromkeys(parts))
            known.update((x, self._ids(f" {x}")) for x in new)
            self.size += sum(map(len, new))
        return self._ids(first) + b"".join(map(known.__getitem__, parts))


def cut(n: int, room: int, loss: float) -> Iterator[int]:
    """Lengths of the pieces of a document of ``n`` tokens; each loses at most ``loss`` of its share of a sequence."""
    while n > 0:
        k = room // n
        if k and k * n >= room * (1 - loss):
            yield n
            return
        piece = room // (k + 1)
        yield piece
        n -= piece


#: doc_id, start, ids, doc_tokens
Piece = tuple[int | None, int, bytes, int]


def fill(pieces: Iterator[Piece], room: int) -> Iterator[list[Piece]]:
    """Full sequences of each class, then the rest end to end, cut where sequences end."""
    classes: dict[int, list[Piece]] = {}
    for piece in pieces:
        k = room // (len(piece[2]) // ID_BYTES)
        same = classes.setdefault(k, [])
        same.append(piece)
        if len(same) == k:
            yield classes.pop(k)
    sequence, free = [], room * ID_BYTES
    for doc, start, ids, tokens in (piece for k in sorted(classes) for piece in classes[k]):
        while ids:
            part, ids = ids[:free], ids[free:]
            sequence.append((doc, start, part, tokens))
            start += len(part) // ID_BYTES
            free -= len(part)
            if not free:
                yield sequence
                sequence, free = [], room * ID_BYTES
    if sequence:
        yield sequence


def pack(docs: DataFrame, tokenizer_file: str, room: int = ROOM, end_id: int = END_ID, loss: float = 0.03) -> DataFrame:
    """The pieces of packed sequences: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; ``start`` is its place among the document's ids, which end with
    ``end_id``; ``offset`` is its place in the sequence. Null and empty texts
    are that one id. Repeated rows are packed each, null ids stay null, and an
    empty table gives no pieces. ``tokenizer_file`` must be readable on every worker.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_file)

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    ids = encoder.encode(text or "") + end
                    start, tokens = 0, len(ids) // ID_BYTES
                    for n in cut(tokens, room, loss):
                        yield None if pd.isna(doc) else int(doc), start, ids[start * ID_BYTES : (start + n) * ID_BYTES], tokens
                        start += n

        rows: list[tuple] = []
        first = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(fill(pieces(), room)):
            offset = 0
            for doc, start, ids, tokens in sequence:
                rows.append((doc, start, len(ids) // ID_BYTES, ids, tokens, first + number, offset))
                offset += len(ids) // ID_BYTES
            if len(rows) >= 5000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(packed, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return frame.astype({"doc_id": "Int64"})


def documents_packed(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of each piece's ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack(read_table(spark, folder, "documents"), file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
