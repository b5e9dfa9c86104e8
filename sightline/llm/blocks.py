"""Text in blocks of bounded size, and totals of keys over all blocks.

A block is a group of documents small enough for one task. Work on words,
n-grams or phrases that needs a figure from the whole corpus (how often a word
occurs, how many documents hold an n-gram) runs in three steps:

1. every block reduces its own text to distinct 64-bit keys with a count each;
2. the keys travel by their leading bits to *slots*, where equal keys of
   different blocks are added up;
3. the totals return to the blocks they came from, in the order sent, and meet
   the same documents again.

A key that is frequent anywhere reaches a slot once per block, never once per
occurrence, so no slot grows with a hot word or a hot document. Keys travel as
packed arrays, a few large rows instead of one row a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 3 << 20
SLOT_BYTES = 2 << 20
LEAST_BLOCKS = 24
DOCUMENTS = "block int, doc_id long, text string"
SENT = "slot int, block int, keys binary, counts binary"
TOTALS = "block int, slot int, totals binary"
SUMMED = TOTALS + ", occurrences array<long>, distinct array<long>"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, slot_bytes: int = SLOT_BYTES) -> tuple[DataFrame, int]:
    """``doc_id, text`` of all documents with a ``block`` each, and the number of slot bits.

    Documents are dealt by a hash of id and text; a null text becomes ''. The
    number of blocks and slots follows the total size of the text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // block_bytes))
    bits = max(4, (size // slot_bytes).bit_length())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
    ), bits


def rows_of(table: pa.Table) -> Iterator[tuple[int | None, str]]:
    """``doc_id, text`` of a block, by ascending id (nulls first), then text: the same order in every pass."""
    ids, texts = table.column("doc_id").to_pylist(), table.column("text").to_pylist()
    for i in sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i])):
        yield ids[i], texts[i]


def send(block: int, keys: np.ndarray, counts: np.ndarray, bits: int, wide: bool = True) -> pa.Table:
    """A block's distinct ascending ``keys`` cut by slot. Narrow keys keep 32 bits behind
    the slot's: enough where a rare mix-up only weakens a filter."""
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]]) if len(keys) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(keys)]
    if not wide:
        keys = (keys >> np.uint64(32 - bits)).astype(np.uint32)
    counts = np.ascontiguousarray(counts, dtype=np.uint32)
    return pa.table({
        "slot": pa.array(slots[starts], pa.int32()), "block": pa.array(np.full(len(starts), block), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
    })


def add_up(sent: DataFrame, wide: bool = True, columns: int = 1) -> DataFrame:
    """Sums of the counts of equal keys over all blocks, returned to each block in the order sent.

    Keys can carry several counts each (``columns``). The first row of a slot
    also has each column's sum and its number of keys above zero, and last the
    number of keys above zero in any column.
    """

    def slot(table: pa.Table) -> pa.Table:
        kind = np.uint64 if wide else np.uint32
        parts = [np.frombuffer(k, kind) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()]).reshape(-1, columns)
        _, where = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.stack([np.bincount(where, counts[:, k]) for k in range(columns)], axis=1)
        totals = np.minimum(sums, 0xFFFFFFFF).astype(np.uint32)[where]
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({
            "block": table.column("block"), "slot": table.column("slot"),
            "totals": pa.array([t.tobytes() for t in np.split(totals, ends[:-1])], pa.binary()),
            "occurrences": pa.array([sums.sum(axis=0).astype(np.int64)] + [None] * (len(parts) - 1), pa.list_(pa.int64())),
            "distinct": pa.array([[*(sums > 0).sum(axis=0), (sums > 0).any(axis=1).sum()]] + [None] * (len(parts) - 1), pa.list_(pa.int64())),
        })

    return sent.groupBy("slot").applyInArrow(slot, SUMMED)


def received(table: pa.Table, column: str = "totals", kind: type = np.uint32) -> np.ndarray:
    """The figures that came back to a block, in the order of its ascending keys."""
    parts = sorted(zip(table.column("slot").to_pylist(), table.column(column).to_pylist()))
    return np.frombuffer(b"".join(p for _, p in parts), kind)


def with_totals(docs: DataFrame, totals: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(documents, returned rows)`` on every block."""
    return docs.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(work, schema)
