"""Byte-pair encoding and decoding with a merge queue over linked symbols.

A piece of text starts as one symbol a byte. Adjacent symbols that a merge
rule covers wait in a priority queue by the rule's rank; the symbols form a
doubly linked list, so a merge touches only its neighbours. Queue entries
whose symbols have since changed are stale and are skipped. Decoding
concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the vocabulary.
GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the split pattern's \s has it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Runs between white space. Each is a whole number of the pattern's pieces, so it can be remembered as one.
RUNS = re.compile(rf"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]")
REMEMBERED = 700_000


@dataclass(frozen=True)
class Vocabulary:
    ranks: dict[bytes, int]
    special: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]

    def strings(self) -> list[bytes]:
        """The byte string of every id."""
        size = max([*self.ranks.values(), *self.special.values()]) + 1
        out = [b""] * size
        for string, k in self.ranks.items():
            out[k] = string
        for string, k in self.special.items():
            out[k] = string.encode()
        return out


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for
    themselves, the rest as the characters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_byte_bpe(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary with its merge rules from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    of_char = printable_bytes()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ids = content["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        a, b = pair if isinstance(pair, list) else pair.split(" ")
        merges[ids[a], ids[b]] = rank, ids[a + b]
    ranks = {bytes(map(of_char.__getitem__, token)): k for token, k in ids.items() if token not in special}
    return Vocabulary(ranks, special, merges)


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merge rules to a list of symbols, lowest rank first and leftmost among equals."""
    n = len(symbols)
    symbols, before, after = list(symbols), list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(*merges[pair], k, *pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(queue)
    while queue:
        _, whole, k, left, right = heapq.heappop(queue)
        following = after[k]
        if symbols[k] != left or following >= n or symbols[following] != right:
            continue
        symbols[k], symbols[following] = whole, -1
        after[k] = beyond = after[following]
        if beyond < n:
            before[beyond] = k
            if found := merges.get((whole, symbols[beyond])):
                heapq.heappush(queue, (*found, k, whole, symbols[beyond]))
        if (earlier := before[k]) >= 0 and (found := merges.get((symbols[earlier], whole))):
            heapq.heappush(queue, (*found, earlier, symbols[earlier], whole))
    return [s for s in symbols if s >= 0]


class Codec(dict):
    """Encodes and decodes texts; remembers the packed ids of the runs it has met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.merges, self.strings = vocabulary.merges, vocabulary.strings()
        self.single = [vocabulary.ranks[bytes([b])] for b in range(256)]
        self.special = {text: np.uint32(k).tobytes() for text, k in vocabulary.special.items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.split = regex.compile(GPT_SPLIT)

    def __missing__(self, run: str) -> bytes:
        ids: list[int] = []
        for piece in self.split.findall(run):
            ids += merge([self.single[b] for b in piece.encode()], self.merges)
        packed = np.array(ids, "<u4").tobytes()
        if len(run) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers; special strings become their ids."""
        parts = self.specials.split(text) if self.specials else [text]
        return b"".join(
            self.special[part] if k % 2 else b"".join(map(self.__getitem__, RUNS.findall(part))) for k, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(read_byte_bpe(path))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every text as little-endian 32-bit numbers.

    One row per row of ``docs``; a null or empty text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        for batch in batches:
            ids = pa.array((encode(text.as_py() or "") for text in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text``: the rows of :func:`encode_documents` with their text put together again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(tokenizer).decode
        for batch in batches:
            texts = pa.array((decode(ids.as_py() or b"") for ids in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
