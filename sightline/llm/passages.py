"""Removal of passages that an earlier document already holds, by prefix-free parsing.

The text is parsed into phrases by a rolling hash: the trigger of a window of
``length`` bytes is the lowest hash among the shorter strings inside it, and a
phrase is a run of windows with the same trigger, together with the bytes its
last window needs. A trigger depends on nothing outside its window, so equal
windows lie in phrases with equal triggers, wherever their documents are.

Blocks of documents first send triggers with a fingerprint of the phrase and its
smallest document. That settles triggers which one document alone holds, and
those whose phrase is the same everywhere, as it is inside copies and repeated
passages. Only phrases that differ around one trigger, mostly at the edges of
passages, have to be compared: they are the dictionary. A suffix array of it,
built by prefix doubling to the depth of ``length`` bytes, brings equal windows
together, and the parse gives each group of equal windows its smallest document.

A trigger with differing phrases in very many blocks would gather them all in one
task. There each window travels on its own, by a 64-bit hash of its bytes, and
so the windows of one trigger spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from sightline.llm.blocks import in_blocks, received, rows_of, with_totals
from sightline.llm.words import mixed

TRIGGERS = "slot int, block int, keys binary, prints binary, holders binary"
PHRASES = "slot int, block int, loose boolean, texts binary, lengths binary, holders binary"
STATES = "block int, slot int, kind int, totals binary"
KEPT = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
#: Text of a block, and text whose triggers meet in one slot. A block sends up to one row to every slot.
BLOCK_BYTES = 6 << 20
SLOT_BYTES = 8 << 20
#: Windows hashed at once, so that long texts take little memory besides themselves.
CHUNK = 1 << 20
#: A trigger whose phrases differ in more blocks than this is compared window by window.
GATHERED = 64
#: What is known of a trigger: one document has it; its phrase is the same everywhere and stands
#: in an earlier document of another block, or first in this block; its phrases differ, in few or in many blocks.
ALONE, EARLIER, FIRST, DIFFERS, SPREAD = range(5)


@lru_cache(maxsize=64)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from the power zero on."""
    out = np.full((2, size), 1, np.uint64)
    out[0, 1:], out[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(out, axis=1, dtype=np.uint64))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    bounds = np.zeros(len(edges) + 2, np.int64)
    bounds[1:-1], bounds[-1] = edges, len(values)
    return (bounds[:-1], bounds[1:]) if len(values) else (bounds[:0], bounds[:0])


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every position on."""
    up, down = powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def in_chunks(hashes: Callable[[np.ndarray, int], np.ndarray], data: np.ndarray, length: int) -> np.ndarray:
    """A figure for every window of ``length`` bytes, worked out for a bounded number of windows at a time."""
    parts = [hashes(data[k : k + CHUNK + length - 1], length) for k in range(0, len(data) - length + 1, CHUNK)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def triggers(data: np.ndarray, length: int) -> np.ndarray:
    """The trigger of every window of ``length`` bytes: the lowest rolling hash of the strings half as long in it."""
    width = length // 2
    lowest = rolling_hash(data, width)
    covered, wanted = 1, length - width + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return lowest


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids with their low and high halves apart, so that high halves compress to almost nothing."""
    return np.ascontiguousarray(ids, np.int64).view(np.uint32).reshape(-1, 2).T.tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint32).reshape(2, -1).T).view(np.int64).ravel()


def pack_prints(prints: np.ndarray) -> bytes:
    """Fingerprints of 48 bits."""
    return prints.view(np.uint16).reshape(-1, 4)[:, :3].tobytes()


def unpack_prints(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint16).reshape(-1, 3)
    return np.ascontiguousarray(np.pad(parts, ((0, 0), (0, 1)))).view(np.uint64).ravel()


def by_slot(keys: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """The slots of ascending keys, and which of the keys go to each."""
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts, ends = runs(slots)
    return [(int(slots[a]), slice(a, b)) for a, b in zip(starts.tolist(), ends.tolist())]


class Block:
    """The documents of a block, their phrases, and what it has of every trigger."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.docs = [(doc_id, text.encode()) for doc_id, text in rows_of(table)] if table.num_rows else []
        self.number = table.column("block")[0].as_py() if table.num_rows else 0
        self.parses = []
        for doc_id, text in self.docs:
            found = in_chunks(triggers, np.frombuffer(text, np.uint8), length) if doc_id is not None else np.zeros(0, np.uint64)
            starts, ends = runs(found)
            phrases = (xxh3_64_intdigest(text[a : b + length - 1]) >> 16 | 1 for a, b in zip(starts.tolist(), ends.tolist()))
            self.parses.append((starts, ends, mixed(found[starts]), np.fromiter(phrases, np.uint64, len(starts))))
        nothing = [np.zeros(0, np.uint64)]
        keys, prints = (np.concatenate([p[k] for p in self.parses] or nothing) for k in (2, 3))
        ids = np.repeat(np.array([d or 0 for d, _ in self.docs], np.int64), [len(p[0]) for p in self.parses])
        # Documents come by ascending id, so the first of equal triggers has the smallest.
        order = np.argsort(keys, kind="stable")
        keys, prints, ids = keys[order], prints[order], ids[order]
        starts, ends = runs(keys)
        self.keys, self.first = keys[starts], ids[starts]
        self.shared = ids[ends - 1] != self.first
        same = np.minimum.reduceat(prints, starts) == np.maximum.reduceat(prints, starts) if len(keys) else self.shared
        self.prints = np.where(same, prints[starts], np.uint64(0))

    def compare(self, states: np.ndarray, bits: int) -> None:
        """Apply what is known of the triggers, and find the phrases and windows that are left to compare."""
        here = np.where(self.prints > 0, FIRST, DIFFERS)
        states = np.where((states == ALONE) & self.shared, here, states)
        self.slots: dict[int, dict[bytes, int]] = {}
        self.places: list[list[tuple[int, int, int, bytes]]] = []
        self.flags: list[np.ndarray] = []
        self.loose: list[tuple[np.ndarray, np.ndarray]] = []
        for (doc_id, text), (starts, ends, keys, _) in zip(self.docs, self.parses):
            at = np.searchsorted(self.keys, keys)
            state = states[at]
            gone = (state == EARLIER) | ((state == FIRST) & (self.first[at] < (doc_id or 0)))
            self.flags.append(np.repeat(gone, ends - starts))
            some = state == DIFFERS
            slots = (keys[some] >> np.uint64(64 - bits)).tolist()
            places = []
            for start, end, slot in zip(starts[some].tolist(), ends[some].tolist(), slots):
                phrase = text[start : end + self.length - 1]
                self.slots.setdefault(slot, {}).setdefault(phrase, doc_id)
                places.append((start, end, slot, phrase))
            self.places.append(places)
            where = np.flatnonzero(np.repeat(state == SPREAD, ends - starts))
            hashes = in_chunks(rolling_hash, np.frombuffer(text, np.uint8), self.length)[where] if len(where) else np.zeros(0, np.uint64)
            self.loose.append((where, hashes))
        windows = np.concatenate([h for _, h in self.loose] or [np.zeros(0, np.uint64)])
        owners = np.repeat(np.array([d or 0 for d, _ in self.docs], np.int64), [len(w) for w, _ in self.loose])
        self.windows, first = np.unique(windows, return_index=True)
        self.owners = owners[first]


def send_triggers(length: int, bits: int) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        block = Block(table, length)
        rows = [
            (slot, block.number, (block.keys[some] >> np.uint64(32 - bits)).astype(np.uint32).tobytes(), pack_prints(block.prints[some]), pack_ids(block.first[some]))
            for slot, some in by_slot(block.keys, bits)
        ]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("slot", "block", "keys", "prints", "holders"), columns, types)})

    return work


def settle(keys: np.ndarray, prints: np.ndarray, holders: np.ndarray, gathered: int = GATHERED) -> np.ndarray:
    """The state of every trigger sent, given all that any block sent of it."""
    order = np.argsort(keys, kind="stable")
    starts, ends = runs(keys[order])
    low, high = np.minimum.reduceat(prints[order], starts), np.maximum.reduceat(prints[order], starts)
    least = np.repeat(np.minimum.reduceat(holders[order], starts), ends - starts)
    blocks = np.repeat(ends - starts, ends - starts)
    same = np.repeat((low == high) & (low > 0), ends - starts)
    state = np.where(same, np.where(least < holders[order], EARLIER, FIRST), np.where(blocks > gathered, SPREAD, DIFFERS))
    out = np.empty(len(keys), np.uint8)
    out[order] = np.where(blocks == 1, ALONE, state)
    return out


def settle_slot(gathered: int) -> Callable[[pa.Table], pa.Table]:
    """One byte for every trigger sent, in the order sent."""

    def work(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(b, np.uint32) for b in table.column("keys").to_pylist()]
        prints = np.concatenate([unpack_prints(b) for b in table.column("prints").to_pylist()])
        holders = np.concatenate([unpack_ids(b) for b in table.column("holders").to_pylist()])
        states = settle(np.concatenate(keys), prints, holders, gathered)
        parts = np.split(states, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({
            "block": table.column("block"), "slot": table.column("slot"), "kind": pa.array(np.zeros(len(keys)), pa.int32()),
            "totals": pa.array([p.tobytes() for p in parts], pa.binary()),
        })

    return work


def send_phrases(length: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def work(table: pa.Table, totals: pa.Table) -> pa.Table:
        block = Block(table, length)
        block.compare(received(totals, kind=np.uint8), bits)
        rows = [
            (slot, block.number, False, b"".join(phrases), np.array([*map(len, phrases)], np.uint32).tobytes(), pack_ids(np.array([*phrases.values()])))
            for slot, phrases in block.slots.items()
        ] + [
            (slot, block.number, True, b"", block.windows[some].tobytes(), pack_ids(block.owners[some])) for slot, some in by_slot(block.windows, bits)
        ]
        columns = list(zip(*rows)) or [[]] * 6
        types = [pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("slot", "block", "loose", "texts", "lengths", "holders"), columns, types)})

    return work


def window_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from every position on: a suffix array's order to that depth.

    Starts from eight bytes read as a number and doubles the depth with every sort.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)]
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)
    depth = min(8, length)
    rank = np.unique(first >> np.uint64(64 - 8 * depth), return_inverse=True)[1].astype(np.int64)
    while depth < length:
        step = min(depth, length - depth)
        following = np.r_[rank[step:], np.zeros(min(step, len(rank)), np.int64)]
        rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1].astype(np.int64)
        depth += step
    return rank


def window_places(phrases: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases' bytes, and the phrase and position of each window."""
    sizes = np.fromiter(map(len, phrases), np.int64, len(phrases))
    windows = sizes - length + 1
    phrase = np.repeat(np.arange(len(sizes)), windows)
    shift = (np.cumsum(sizes) - sizes) - (np.cumsum(windows) - windows)
    return np.frombuffer(b"".join(phrases), np.uint8), phrase, np.arange(len(phrase)) + shift[phrase]


def window_holders(phrases: list[bytes], smallest: np.ndarray, length: int) -> np.ndarray:
    """The smallest document that has each window of each phrase.

    Phrases none of whose windows can occur in another phrase are set apart by
    a table of hashes; the suffix array orders the rest.
    """
    data, phrase, at = window_places(phrases, length)
    cell = (rolling_hash(data, length)[at] >> np.uint64(42)).astype(np.int64)
    busy = np.bincount(phrase, np.bincount(cell, minlength=1 << 22)[cell] > 1, minlength=len(phrases)) > 0
    out = smallest[phrase]
    if busy.any():
        data, some, at = window_places([p for p, b in zip(phrases, busy) if b], length)
        rank = window_ranks(data, length)[at]
        least = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, rank, smallest[busy][some])
        out[busy[phrase]] = least[rank]
    return out


def compare_phrases(table: pa.Table, length: int) -> list[bytes]:
    """For every phrase sent, one bit a window: whether a smaller document than the phrase's holder has it."""
    dictionary: dict[bytes, int] = {}
    parse, holders = [], []
    for texts, lengths, held in zip(*(table.column(c).to_pylist() for c in ("texts", "lengths", "holders"))):
        ends = np.cumsum(np.frombuffer(lengths, np.uint32).astype(np.int64)).tolist()
        parse.append(np.array([dictionary.setdefault(texts[a:b], len(dictionary)) for a, b in zip([0, *ends], ends)], np.int64))
        holders.append(unpack_ids(held))
    if not parse:
        return []
    smallest = np.full(len(dictionary), np.iinfo(np.int64).max)
    np.minimum.at(smallest, np.concatenate(parse), np.concatenate(holders))
    windows = np.fromiter(map(len, dictionary), np.int64, len(dictionary)) - length + 1
    before = np.cumsum(windows) - windows
    holder = window_holders(list(dictionary), smallest, length)
    marks = []
    for phrases, held in zip(parse, holders):
        n = windows[phrases]
        own = np.repeat(np.arange(len(phrases)), n)
        which = np.arange(len(own)) - (np.cumsum(n) - n)[own] + before[phrases][own]
        marks.append(np.packbits(holder[which] < held[own]).tobytes())
    return marks


def compare_windows(table: pa.Table) -> list[bytes]:
    """For every window sent on its own, a byte: whether a smaller document than its holder has it."""
    keys = [np.frombuffer(b, np.uint64) for b in table.column("lengths").to_pylist()]
    if not keys:
        return []
    holders = np.concatenate([unpack_ids(b) for b in table.column("holders").to_pylist()])
    states = settle(np.concatenate(keys), np.ones(len(holders), np.uint64), holders)
    return [p.tobytes() for p in np.split((states == EARLIER).astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])]


def compare_slot(length: int) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        loose = np.array(table.column("loose").to_pylist(), bool)
        phrases, windows = table.filter(pa.array(~loose)), table.filter(pa.array(loose))
        both = pa.concat_tables([phrases, windows])
        return pa.table({
            "block": both.column("block"), "slot": both.column("slot"), "kind": pa.array(np.where(np.sort(loose), 2, 1), pa.int32()),
            "totals": pa.array(compare_phrases(phrases, length) + compare_windows(windows), pa.binary()),
        })

    return work


def cut_passages(length: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def work(table: pa.Table, returned: pa.Table) -> pa.Table:
        block = Block(table, length)
        kind = np.array(returned.column("kind").to_pylist(), np.int64)
        block.compare(received(returned.filter(pa.array(kind == 0)), kind=np.uint8), bits)
        marks: dict[int, np.ndarray] = {}
        hits: dict[int, dict[bytes, int]] = {}
        of_slot = returned.filter(pa.array(kind == 1))
        for slot, packed in zip(of_slot.column("slot").to_pylist(), of_slot.column("totals").to_pylist()):
            sizes = np.fromiter(map(len, block.slots[slot]), np.int64, len(block.slots[slot])) - length + 1
            starts = np.cumsum(sizes) - sizes
            marks[slot] = np.unpackbits(np.frombuffer(packed, np.uint8), count=int(sizes.sum()))
            some = np.maximum.reduceat(marks[slot], starts) > 0
            hits[slot] = {phrase: start for phrase, start, hit in zip(block.slots[slot], starts.tolist(), some.tolist()) if hit}
        earlier = received(returned.filter(pa.array(kind == 2)), kind=np.uint8) > 0
        out = []
        for (doc_id, text), places, known, (where, hashes) in zip(block.docs, block.places, block.flags, block.loose):
            flags = np.zeros(len(text), np.int8)
            flags[: len(known)] = known
            for start, end, slot, phrase in places:
                if block.slots[slot][phrase] < doc_id:
                    flags[start:end] = 1
                elif (at := hits[slot].get(phrase)) is not None:
                    flags[start:end] = marks[slot][at : at + end - start]
            if len(where):
                at = np.searchsorted(block.windows, hashes)
                flags[where] = earlier[at] | (block.owners[at] < doc_id)
            if not flags.any():
                out.append((doc_id, len(text), [], text))
                continue
            begins = np.flatnonzero(np.diff(flags, prepend=0) == 1)
            ends = np.flatnonzero(np.diff(flags, append=0) == -1) + length
            change = np.zeros(len(text) + 1, np.int64)
            change[begins] += 1
            np.subtract.at(change, ends, 1)
            removed = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.r_[False, removed, False].astype(np.int8))).reshape(-1, 2).tolist()
            kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if edges else text
            out.append((doc_id, len(text), [{"start": a, "length": b - a} for a, b in edges], kept))
        columns = list(zip(*out)) or [[]] * 4
        span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        types = [pa.int64(), pa.int64(), pa.list_(span), pa.binary()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "n_bytes", "spans", "kept"), columns, types)})

    return work


def remove_repeated_passages(docs: DataFrame, length: int = 50, gathered: int = GATHERED) -> DataFrame:
    """Remove each byte of a ``length``-byte string that also starts in a document with a smaller id.

    Texts are compared as UTF-8 bytes and as they came in, not as what is left
    of them; a match never runs from one document into another. Returns one
    row per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans`` and
    the ``kept`` bytes. A null text is empty. Rows with the same ``doc_id``
    leave each other as they are; a row without ``doc_id`` is neither cut nor
    a reason to cut others. ``gathered`` is the number of blocks up to which
    differing phrases of one trigger are compared in one task.
    """
    blocks, bits = in_blocks(docs, BLOCK_BYTES, SLOT_BYTES)
    triggers_sent = blocks.groupBy("block").applyInArrow(send_triggers(length, bits), TRIGGERS)
    states = triggers_sent.groupBy("slot").applyInArrow(settle_slot(gathered), STATES)
    phrases = with_totals(blocks, states, send_phrases(length, bits), PHRASES)
    marks = phrases.groupBy("slot").applyInArrow(compare_slot(length), STATES)
    return with_totals(blocks, states.union(marks), cut_passages(length, bits), KEPT)
