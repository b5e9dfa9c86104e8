"""Token counts from a finite-state transducer compiled from a BPE piece vocabulary.

How BPE cuts a text so far can change with the next character, but only near
the end: what matters is which suffixes may still grow into a longer piece and
which piece precedes each of them. That is the state. Reading a character
leads to one next state and changes the number of pieces by a fixed amount,
so counting needs no segmentation at all. States and transitions are compiled
when first met.

Texts are read in chunks. No piece runs across the start of a word, so a chunk
maps every state before it to the same state after its last word start; only
the characters before its first word start depend on what came before. Such
state maps compose associatively, and the maps of a text's chunks are combined
pairwise.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
CHUNK = 1 << 18
REMEMBERED = 700_000
STATES = 150_000


class Transitions(dict):
    """Character to (next state, change of the count), compiled on first use."""

    def __init__(self, machine: Transducer, state: tuple):
        super().__init__()
        self.machine, self.state = machine, state

    def __missing__(self, char: str) -> tuple[Transitions, int]:
        found = self[char] = self.machine.compile(self.state, char)
        return found


class Merge(NamedTuple):
    """A merge of two pieces; characters count as merged before all others."""

    score: float
    left: str = ""
    right: str = ""


UNMERGED = Merge(math.inf)


class Merges(dict):
    """Piece to the last merge that makes it, worked out on first use. None if BPE cuts the
    piece itself, or makes it by merges whose scores do not fall."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine

    def __missing__(self, piece: str) -> Merge | None:
        symbols, last, ordered = self.machine.merge(piece)
        self[piece] = last if ordered and len(symbols) < 2 else None
        return self[piece]


class Transducer:
    """Counts the pieces of BPE with the given piece scores.

    A state lists ``(suffix, piece before it, pieces up to there minus pieces
    so far)`` for every suffix that can still grow into a piece. Characters
    outside the vocabulary count one a byte and end all suffixes.
    """

    START = (("", "", 0),)

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.merges = Merges(self)
        self.growing = {piece[:k] for piece in scores for k in range(len(piece))}
        self.forget()

    def forget(self) -> None:
        """Start over with no compiled states, to bound memory; states still in use stay valid."""
        self.states: dict[tuple, Transitions] = {}
        self.start = self.state(self.START)

    def state(self, key: tuple) -> Transitions:
        if key not in self.states:
            self.states[key] = Transitions(self, key)
        return self.states[key]

    def merge(self, text: str) -> tuple[list[str], Merge, bool]:
        """The pieces BPE makes of ``text``, its last merge, and whether no merge scored above one before it."""
        symbols, last, ordered = list(text), UNMERGED, True
        while True:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores), default=None)
            if best is None:
                return symbols, last, ordered
            k = -best[1]
            ordered = ordered and best[0] <= last.score
            last = Merge(best[0], symbols[k], symbols[k + 1])
            symbols[k : k + 2] = [last.left + last.right]

    def adjacent(self, left: str, right: str) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side.

        The merges inside both are undone, the latest first. A merge of the
        two parts that then touch must not come before the one undone.
        """
        a, b, scores = self.merges[left], self.merges[right], self.scores
        if a is None or b is None:
            return self.merge(left + right)[0] == ([left, right] if left else [right])
        if left + right in scores:
            return not left
        while True:
            if b.score <= a.score:
                if b is UNMERGED:
                    return True
                undone, right = b.score, b.left
                if scores.get(left + right, -math.inf) >= undone:
                    return False
                b = self.merges[right]
            else:
                undone, left = a.score, a.right
                if scores.get(left + right, -math.inf) > undone:
                    return False
                a = self.merges[left]

    def compile(self, state: tuple, char: str) -> tuple[Transitions, int]:
        if char not in self.scores:
            return self.start, len(char.encode())
        piece, change, after = "", 0, []
        for suffix, last, count in state:
            suffix += char
            if not piece and suffix in self.scores and self.adjacent(last, suffix):
                piece, change = suffix, count + 1
            if suffix in self.growing:
                after.append((suffix, last, count))
        return self.state((*((suffix, last, count - change) for suffix, last, count in after), ("", piece, 0))), change

    def run(self, state: Transitions, text: str) -> tuple[Transitions, int]:
        total = 0
        for char in text:
            state, change = state[char]
            total += change
        return state, total


class StateMap(NamedTuple):
    """What a chunk does to the state before it: ``head`` is read from that state; if the
    chunk has a word start, ``count`` pieces follow and ``state`` is the one it ends in."""

    head: str
    count: int = 0
    state: Transitions | None = None


class Counter(dict):
    """Counts tokens of whole texts; remembers the counts of words."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [k for k in range(model.get_piece_size()) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        self.machine = Transducer({model.id_to_piece(k): model.get_score(k) for k in plain})

    def __missing__(self, word: str) -> int:
        """Pieces of a space and ``word``."""
        if len(self.machine.states) > STATES:
            self.machine.forget()
        _, count = self.machine.run(self.machine.start, SPACE + word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def map_of(self, chunk: str) -> StateMap:
        """The state map of a chunk whose spaces are marks."""
        first = re.search(f"[^{SPACE}]{SPACE}", chunk)
        if not first:
            return StateMap(chunk)
        words = WORDS.findall(chunk, first.start() + 1)
        state, count = self.machine.run(self.machine.start, words.pop())
        return StateMap(chunk[: first.start() + 1], count + sum(self[word[1:]] for word in words), state)

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.state is None:
            return StateMap(a.head + b.head, b.count, b.state)
        state, count = self.machine.run(a.state, b.head)
        return StateMap(a.head, a.count + count + b.count, state if b.state is None else b.state)

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(text) <= CHUNK and SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        marked = SPACE + text.replace(" ", SPACE)
        maps = [self.map_of(marked[k : k + CHUNK]) for k in range(0, len(marked), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*pair) if len(pair) > 1 else pair[0] for pair in (maps[k : k + 2] for k in range(0, len(maps), 2))]
        _, before = self.machine.run(self.machine.start, maps[0].head)
        return before + maps[0].count


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text, as the piece model counts them.

    One row per row of ``docs``; a null text counts as empty and has no tokens.
    A split between two chunks can fall into a run of spaces or a word; the
    state maps carry either across.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).count
        for batch in batches:
            tokens = pa.array([count(text or "") for text in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
