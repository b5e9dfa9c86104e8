"""Packing documents into fixed-length training sequences with minimum bin slack.

Documents are encoded and cut at the capacity; whole windows are full as they
are. The remainders are packed by length alone: for the longest remainder
left, a subset-sum over the other lengths, held as the bits of one integer,
finds the multiset that fills the window closest to its capacity, and
backtracking through the bits gives the count of each length. A fill is used
as often as the counts allow, so the work follows the number of distinct
lengths, not of documents. Windows that no multiset fills are joined end to
end and cut at the capacity.

Every partition packs its own documents in buffers of bounded size and hands
what is left over to its next buffer, so nothing is shuffled and at most one
sequence a partition is short.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.bpe import GPT_SPLIT, read_byte_bpe

BUFFER_TOKENS = 4 << 20
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE file as a fast encoder."""
    vocabulary = read_byte_bpe(path)
    return tiktoken.Encoding("packing", pat_str=GPT_SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths from ``counts`` whose sum is at most ``room`` and closest to it.

    Bit ``s`` of the running integer says that sum ``s`` can be reached. A
    length enters in bundles of 1, 2, 4, ... copies, so any number up to its
    count can be taken.
    """
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left:
            bundle = min(bundle, left)
            steps.append((length, bundle, reach))
            reach |= (reach << (length * bundle)) & within
            left -= bundle
            bundle *= 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    taken: dict[int, int] = defaultdict(int)
    for length, bundle, before in reversed(steps):
        if not (before >> total) & 1:
            taken[length] += bundle
            total -= length * bundle
    return dict(taken)


def plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Fills that use up ``counts``, each with the number of windows it is used for."""
    counts = dict(counts)
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        fill = defaultdict(int, fullest_fill(rest, capacity - longest))
        fill[longest] += 1
        times = min(counts[length] // n for length, n in fill.items())
        yield dict(fill), times
        for length, n in fill.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]


class Packer:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)`` and numbers the sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence

    def place(self, window: list, offset: int = 0) -> Iterator[tuple]:
        for doc_id, start, ids, doc_tokens in window:
            yield doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, self.next, offset, ids.tobytes()
            offset += len(ids)
        self.next += 1

    def pack(self, rests: list, last: bool) -> Iterator[tuple]:
        """Rows for the remainders in ``rests``; unless ``last``, what doesn't fill a window stays there."""
        by_length = defaultdict(list)
        for piece in rests:
            by_length[len(piece[2])].append(piece)
        rests.clear()
        for fill, times in plan({length: len(pieces) for length, pieces in by_length.items()}, self.capacity):
            full = sum(length * n for length, n in fill.items()) == self.capacity
            for _ in range(times):
                window = [by_length[length].pop() for length, n in fill.items() for _ in range(n)]
                if full:
                    yield from self.place(window)
                else:
                    rests.extend(window)
        window, room = [], self.capacity
        loose, rests[:] = rests[:], []
        for doc_id, start, ids, doc_tokens in loose:
            while len(ids):
                window.append((doc_id, start, ids[:room], doc_tokens))
                start, room, ids = start + len(ids[:room]), room - len(ids[:room]), ids[room:]
                if not room:
                    yield from self.place(window)
                    window, room = [], self.capacity
        if last and window:
            yield from self.place(window)
        elif window:
            rests.extend(window)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    the end id alone. Returns one row a piece: the document, the piece's first
    position and length in it, the checksum of its ids, the document's number
    of tokens, the sequence, the place there, and the ids as little-endian
    32-bit numbers. Each id lies in exactly one piece. Repeated rows are
    packed each for itself; a null ``doc_id`` is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_to_numpy
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        names = [field.split()[0] for field in PIECES.split(", ")]
        rests: list = []
        held = 0

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    rows.extend(packer.place([(doc_id, start, ids[start : start + capacity], len(ids))]))
                if whole < len(ids):
                    rests.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                    held += len(ids) - whole
                if held >= BUFFER_TOKENS:
                    rows.extend(packer.pack(rests, last=False))
                    held = sum(len(r[2]) for r in rests)
            if rows:
                yield table(rows)
        if rows := list(packer.pack(rests, last=True)):
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
