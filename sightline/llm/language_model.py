"""Scoring texts with causal self-attention over subwords, mixed with word counts.

A text is its words and an end; its words are read as subwords. An attention
layer reads the subwords before and predicts the class of the next one, where
frequent subwords have a class of their own. It starts from how often a class
follows the last subword and learns what the subwords further back, and their
distance, add to that. Two ways lead from the class of a word's first subword to
the word, and their mixture is its probability:

- the word's share among all words of the training documents that begin so;
- its spelling, subword after subword to the end of the word, by the layer's
  classes and each subword's share in its class.

Spellings weigh as much as new words do in the training documents: by the share
of distinct words among occurrences (Witten and Bell).

Training runs in numpy on all blocks of text at once. In each of a few rounds
every task trains on its share of the windows, and the weights are averaged;
over all rounds every window of every training document is used once.

Long texts are read in overlapping windows: a window scores its last positions
and sees the ones before, so every subword is scored once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.blocks import SENT, add_up, in_blocks, received, rows_of, send, with_totals
from sightline.llm.packing import encoder
from sightline.llm.words import WordNumbers, lower_words
from sightline.session import stored

CONTEXT, SCORED, BATCH = 16, 16, 128
WIDTH = 16
#: Subwords with an input vector of their own; the others share the last one.
INPUTS = 1024
#: Classes of subwords that begin a word, and as many of those that continue one.
CLASSES, SHARED = 64, 12
ROUNDS = 3
RATE = 0.01
#: A block's subwords take several times the memory of its text, so blocks are smaller than elsewhere, and slots larger.
BLOCK_BYTES, SLOT_BYTES = 2 << 20, 8 << 20
END = b"\n"
PARTS = {"ends": np.int64, "keys": np.uint64, "at": np.int32, "starts": np.int32, "ids": np.int32}
#: Parts in ascending order, kept as steps from one number to the next.
ASCENDING = {"ends", "keys", "starts"}
READ = "block int, docs array<long>, " + ", ".join(f"{name} binary" for name in PARTS)
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
SCORE_TYPES = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]


@lru_cache(maxsize=2)
def begins_word(tokenizer: str) -> np.ndarray:
    """Which subwords begin with a space, and so begin a word. The end of a text, one past the vocabulary, does too."""
    encoding = encoder(tokenizer)
    flags = np.zeros(encoding.n_vocab + 1, bool)
    flags[:-2] = [encoding.decode_single_token_bytes(k).startswith(b" ") for k in range(encoding.n_vocab - 1)]
    flags[-1] = True
    return flags


def spelled(words: list[bytes], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of ``words``, and where each word's begin, with the total last."""
    encoding, begins = encoder(tokenizer), begins_word(tokenizer)
    texts = ["." if word == END else word.decode() for word in words]
    ids = encoding.encode_to_numpy(" " + " ".join(texts), disallowed_special=()).astype(np.int32)
    starts = np.flatnonzero(begins[ids])
    if len(starts) != len(words):
        # White space beyond ASCII can tie words together, so each is encoded by itself.
        alone = [encoding.encode_ordinary(" " + text) for text in texts]
        ids, starts = np.concatenate(alone).astype(np.int32), np.cumsum([0, *map(len, alone[:-1])])
    if END in words:
        ids[starts[words.index(END)]] = encoding.n_vocab
    return ids, np.append(starts, len(ids))


def packed(name: str, values: np.ndarray) -> bytes:
    """A part of a block, compressed byte place by byte place: the high bytes of small numbers are nearly all zero."""
    values = np.ascontiguousarray(values, PARTS[name])
    if name in ASCENDING:
        values = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(name: str, data: bytes) -> np.ndarray:
    places = np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8)
    values = np.ascontiguousarray(places.reshape(np.dtype(PARTS[name]).itemsize, -1).T).view(PARTS[name]).ravel()
    return np.cumsum(values, dtype=values.dtype) if name in ASCENDING else values


@dataclass
class Text:
    """A block's documents as places among its distinct words, and the subwords of those."""

    docs: list[int | None]
    ends: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    keys: np.ndarray | None = None

    @classmethod
    def of(cls, row: dict) -> Text:
        return cls(row["docs"], **{name: unpacked(name, row[name]) for name in PARTS if name in row})

    def __post_init__(self) -> None:
        self.out = np.array([zlib.crc32(str("" if d is None else d).encode()) % 7 == 2 for d in self.docs])
        sizes = np.diff(self.starts)[self.at].astype(np.int64)
        self.word_ends = np.cumsum(sizes)
        self.firsts = self.word_ends - sizes
        self.stream = self.ids[np.repeat(self.starts[self.at] - self.firsts, sizes) + np.arange(self.word_ends[-1])]
        self.doc_ends = self.word_ends[self.ends - 1]

    def training(self, ends: np.ndarray) -> np.ndarray:
        """Which positions belong to training documents, given where documents end."""
        return np.repeat(~self.out, np.diff(ends, prepend=0))

    def windows(self, chosen: np.ndarray, turn: int = 0, turns: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of positions in ``stream`` (windows by places) and which of them lie in the window's document.

        Of all windows, every ``turns``-th is taken, from number ``turn`` on.
        """
        starts = np.concatenate([[0], self.doc_ends[:-1]])
        counts = np.where(chosen, -(-(self.doc_ends - starts) // SCORED), 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        first = starts[doc] + SCORED * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
        doc, first = doc[turn::turns], first[turn::turns]
        for k in range(0, len(doc), BATCH):
            places = first[k : k + BATCH, None] + np.arange(-CONTEXT, SCORED)
            yield places, (places >= starts[doc[k : k + BATCH], None]) & (places < self.doc_ends[doc[k : k + BATCH], None])


def read_block(tokenizer: str) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        numbers, docs, parts = WordNumbers(), [], []
        for doc_id, text in rows_of(table):
            docs.append(doc_id)
            parts.append(numbers.of([*lower_words(text), END]))
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        names = {number: word for word, number in numbers.items()}
        ids, starts = spelled([names[k] for k in keys.tolist()], tokenizer)
        figures = dict(ends=np.cumsum([*map(len, parts)]), keys=keys, at=at, starts=starts, ids=ids)
        parts = {name: pa.array([packed(name, figures[name])], pa.binary()) for name in PARTS}
        return pa.table({"block": table.column("block")[:1], "docs": pa.array([docs], pa.list_(pa.int64()))} | parts)

    return work


def summed(blocks: DataFrame, figures: Callable[[Iterator[Text]], np.ndarray], size: int) -> np.ndarray:
    """Sum over all tasks of an array of fixed ``size`` that each makes from its blocks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = figures(Text.of(batch.slice(k, 1).to_pylist()[0]) for batch in batches for k in range(batch.num_rows))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(total[places], pa.float64())], ["place", "value"])

    sums = blocks.mapInArrow(rows, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total[sums.place.to_numpy(np.int64)] = sums.value.to_numpy(np.float64)
    return total


class Subwords:
    """What corpus counts say about subwords: their input number, their class, and their share in it."""

    def __init__(self, counts: np.ndarray, begins: np.ndarray):
        by_count = np.argsort(-counts, kind="stable")
        self.input = np.full(len(counts), INPUTS - 1, np.int32)
        self.input[by_count[: INPUTS - 1]] = np.arange(min(len(counts), INPUTS - 1))
        self.group = np.zeros(len(counts), np.int32)
        smooth = counts + 0.01
        for side, chosen in enumerate((begins, ~begins)):
            ranked = by_count[chosen[by_count]]
            alone = CLASSES - SHARED
            rest = np.cumsum(smooth[ranked[alone:]])
            shared = np.minimum(rest / max(rest[-1:].sum(), 1e-9) * SHARED, SHARED - 1).astype(np.int32)
            self.group[ranked] = side * CLASSES + np.concatenate([np.arange(len(ranked[:alone])), alone + shared])
        self.share = np.log(smooth / np.bincount(self.group, smooth, 2 * CLASSES)[self.group])
        self.totals = np.bincount(self.group, counts, 2 * CLASSES)
        self.follows = np.zeros((INPUTS, 2 * CLASSES), np.float32)

    def count_pairs(self, texts: Iterator[Text]) -> np.ndarray:
        """How often each class follows each input in the training documents."""
        total = np.zeros(INPUTS * 2 * CLASSES)
        for text in texts:
            pairs = self.input[np.roll(text.stream, 1)] * (2 * CLASSES) + self.group[text.stream]
            total += np.bincount(pairs[text.training(text.doc_ends)], minlength=len(total))
        return total

    def set_pairs(self, counts: np.ndarray) -> None:
        counts = counts.reshape(INPUTS, 2 * CLASSES)
        overall = (counts.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * 2 * CLASSES)
        self.follows = np.log((counts + 5 * overall) / (counts.sum(axis=1, keepdims=True) + 5)).astype(np.float32)


DISTANCE = np.arange(CONTEXT, CONTEXT + SCORED)[:, None] - np.arange(CONTEXT + SCORED)
SCALE = np.float32(WIDTH**-0.5)
#: Adds up the classes that begin a word, and the others.
SIDES = np.repeat(np.eye(2, dtype=np.float32), CLASSES, axis=0)
SHAPES = {
    "vectors": (INPUTS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
    "distance": (CONTEXT + SCORED,), "output": (WIDTH, 2 * CLASSES),
}
WEIGHTS = sum(int(np.prod(shape)) for shape in SHAPES.values())


def first_weights() -> np.ndarray:
    """Random vectors and maps, no preference for any distance, and no influence on the output yet."""
    draw = np.random.default_rng(5)
    scale = {"vectors": 0.5, "distance": 0.0, "output": 0.0}
    return np.concatenate([draw.normal(size=int(np.prod(s))) * scale.get(n, WIDTH**-0.5) for n, s in SHAPES.items()])


class Attention:
    """One causal self-attention layer that predicts the class of the next subword."""

    def __init__(self, weights: np.ndarray, subwords: Subwords):
        self.flat, self.subwords = weights.astype(np.float32), subwords
        self.w, place = {}, 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            self.w[name] = self.flat[place : place + size].reshape(shape)
            place += size
        self.mean, self.square, self.steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    def forward(self, stream: np.ndarray, places: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the classes at the scored places, and their sums.

        The input of a place is the subword before it; a document begins after the end of another.
        """
        w = self.w
        self.inputs = self.subwords.input[np.take(stream, places - 1, mode="wrap")]
        self.x = w["vectors"][self.inputs]
        self.last = self.x[:, CONTEXT:]
        self.q, self.k = self.last @ (w["query"] * SCALE), self.x @ w["key"]
        #: A column of ones beside the values adds up the attention; places outside the document have neither.
        self.v = np.concatenate([self.x @ w["value"], np.ones((*inside.shape, 1), np.float32)], axis=-1)
        self.v *= inside[..., None]
        seen = self.q @ np.ascontiguousarray(self.k.transpose(0, 2, 1))
        np.exp(np.minimum(seen, np.float32(60), out=seen), out=seen)
        seen *= np.where(DISTANCE >= 0, np.exp(w["distance"])[np.maximum(DISTANCE, 0)], np.float32(0))
        mixed = seen @ self.v
        self.seen, self.sum = seen, np.maximum(mixed[..., -1:], np.float32(1e-30))
        self.mixed = mixed[..., :-1] / self.sum
        classes = self.mixed.reshape(-1, WIDTH) @ w["output"]
        classes += np.take(self.subwords.follows, self.inputs[:, CONTEXT:].ravel(), axis=0)
        np.exp(classes, out=classes)
        return classes, classes @ SIDES

    def train(self, stream: np.ndarray, places: np.ndarray, inside: np.ndarray, rate: float) -> None:
        """One step of Adam towards the subwords that follow."""
        w, scored = self.w, inside[:, CONTEXT:].ravel()
        error, sums = self.forward(stream, places, inside)
        target = self.subwords.group[np.take(stream, places[:, CONTEXT:].ravel(), mode="clip")]
        share = scored / np.float32(max(1, scored.sum()))
        error *= (share / sums.sum(axis=1))[:, None]
        error[np.arange(len(error)), target] -= share
        back = (error @ w["output"].T).reshape(self.mixed.shape)
        level = (back * self.mixed).sum(axis=-1, keepdims=True)
        back = np.concatenate([back, -level], axis=-1) / self.sum
        dv = (self.seen.transpose(0, 2, 1) @ back)[..., :-1] * inside[..., None]
        pull = back @ np.ascontiguousarray(self.v.transpose(0, 2, 1))
        pull *= self.seen
        dq, dk, by_distance = pull @ self.k * SCALE, pull.transpose(0, 2, 1) @ self.q, pull.sum(axis=0)
        rows = lambda a: a.reshape(-1, a.shape[-1])
        dx = (rows(dk) @ w["key"].T + rows(dv) @ w["value"].T).reshape(self.x.shape)
        dx[:, CONTEXT:] += dq @ w["query"].T
        cells = (self.inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
        gradient = np.concatenate([
            np.bincount(cells, dx.ravel(), INPUTS * WIDTH), (rows(self.last).T @ rows(dq)).ravel(), (rows(self.x).T @ rows(dk)).ravel(),
            (rows(self.x).T @ rows(dv)).ravel(), np.bincount(np.maximum(DISTANCE, 0).ravel(), by_distance.ravel(), CONTEXT + SCORED),
            (rows(self.mixed).T @ error).ravel(),
        ]).astype(np.float32)
        self.steps += 1
        self.mean += np.float32(0.1) * (gradient - self.mean)
        self.square += np.float32(0.01) * (gradient * gradient - self.square)
        size = np.sqrt(self.square / np.float32(1 - 0.99**self.steps)) + np.float32(1e-6)
        self.flat -= np.float32(rate / (1 - 0.9**self.steps)) * self.mean / size


def train_round(weights: np.ndarray, subwords: Subwords, turn: int) -> Callable[[Iterator[Text]], np.ndarray]:
    """A task's weights after its windows of this round, times their number, and last that number."""

    def figures(texts: Iterator[Text]) -> np.ndarray:
        layer, used = Attention(weights, subwords), 0
        for text in texts:
            for places, inside in text.windows(~text.out, turn, ROUNDS):
                layer.train(text.stream, places, inside, RATE / (1 + turn))
                used += len(places)
        return np.append(layer.flat.astype(np.float64) * used, used)

    return figures


def fit(blocks: DataFrame, tokenizer: str) -> tuple[Subwords, np.ndarray]:
    """Subword counts and attention weights from all training documents of ``blocks``.

    What reaches the driver are tables of the vocabulary's or the layer's size,
    whatever the size of the corpus.
    """
    begins = begins_word(tokenizer)

    def count(texts: Iterator[Text]) -> np.ndarray:
        total = np.zeros(len(begins))
        for text in texts:
            total += np.bincount(text.stream[text.training(text.doc_ends)], minlength=len(total))
        return total

    subwords = Subwords(summed(blocks, count, len(begins)), begins)
    subwords.set_pairs(summed(blocks, subwords.count_pairs, INPUTS * 2 * CLASSES))
    weights = first_weights()
    for turn in range(ROUNDS):
        *total, used = summed(blocks, train_round(weights, subwords, turn), WEIGHTS + 1)
        weights = np.array(total) / used if used else weights
    return subwords, weights


def word_scores(text: Text, layer: Attention) -> tuple[np.ndarray, np.ndarray]:
    """Natural log-probabilities for every word, given the subwords before: of its first class, and of its spelling from there.

    A word's subwords are followed by the begin of another word. That begin
    belongs to the word before, so that probabilities of words sum to one.
    """
    logs, begin = np.zeros(len(text.stream)), np.zeros(len(text.stream) + 1)
    for places, inside in text.windows(np.ones(len(text.docs), bool)):
        (classes, sums), scored = layer.forward(text.stream, places, inside), inside[:, CONTEXT:].ravel()
        at, row = places[:, CONTEXT:].ravel()[scored], np.flatnonzero(scored)
        subword, sums = text.stream[at], sums[row].astype(np.float64)
        total = np.log(sums.sum(axis=1))
        logs[at] = np.log(classes[row, layer.subwords.group[subword]]) - total
        begin[at] = np.log(sums[:, 0]) - total
    after = begin[text.word_ends]
    after[text.ends - 1] = 0
    first = logs[text.firsts]
    logs += layer.subwords.share[text.stream]
    return first - begin[text.firsts], np.add.reduceat(logs, text.firsts) - first + after


def score(subwords: Subwords, weights: np.ndarray, n: int, v: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    names = [field.split()[0] for field in SCORES.split(", ")]

    def work(table: pa.Table, totals: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in zip(names, SCORE_TYPES)})
        text = Text.of(table.to_pylist()[0])
        known = received(totals).astype(np.float64)
        first, spelling = word_scores(text, Attention(weights, subwords))
        begun = subwords.totals[subwords.group[text.ids[text.starts[:-1]]]]
        with np.errstate(divide="ignore"):
            counted = np.log(known / np.maximum(begun, 1) * n / max(n + v, 1))[text.at]
        new = np.log(np.where(begun > 0, v / max(n + v, 1), 1))[text.at]
        logs = first + np.logaddexp(counted, new + spelling)
        firsts = np.concatenate([[0], text.ends[:-1]])
        base = np.log10((known + 1) / (n + v + 1))[text.at]
        columns = [
            text.docs, text.out, text.ends - firsts, np.add.reduceat((known > 0)[text.at].astype(np.int64), firsts),
            np.full(len(firsts), n), np.add.reduceat(base, firsts), np.add.reduceat(logs, firsts) / np.log(10),
        ]
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, SCORE_TYPES)})

    return work


def send_words(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every block's distinct words with their counts in training documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                text = Text.of(row)
                counts = np.bincount(text.at[text.training(text.ends)], minlength=len(text.keys))
                yield from send(row["block"], text.keys, counts, bits).to_batches()

    return work


def score_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Train on six of seven documents and score all: log10 probabilities of whole texts.

    Words are split at ASCII white space, with A-Z in lower case; a text's
    words and one end are its tokens. Returns one row per row of ``docs``:
    ``n_known`` tokens occur in the ``train_tokens`` of the training documents,
    ``base_score`` is the text under smoothed word frequencies, ``score`` under
    the model. A null text is empty: its end alone is scored. Whether a
    document is held out depends on its id; a null id counts as an empty one.
    """
    texts, bits = in_blocks(docs, BLOCK_BYTES, SLOT_BYTES)
    blocks = stored(texts.groupBy("block").applyInArrow(read_block(tokenizer), READ), "subwords")
    subwords, weights = fit(blocks, tokenizer)
    totals = stored(add_up(blocks.mapInArrow(send_words(bits), SENT)), "totals")
    n, v = totals.agg(F.sum(F.element_at("occurrences", 1)), F.sum(F.element_at("distinct", -1))).first()
    return with_totals(blocks.drop("keys"), totals.select("block", "slot", "totals"), score(subwords, weights, int(n or 0), int(v or 0)), SCORES)
