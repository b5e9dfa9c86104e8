"""Token ids in binary shard files with a minimal perfect hash index.

A shard file is the ids of its documents, one after another in ascending order
of ``doc_id`` and each closed by the end id, as plain little-endian numbers of
two or four bytes; then an index; then a trailer of fixed size. The index is a
minimal perfect hash: bit arrays, one a level, in which every key sets a bit
that no other key of the level wants, and keys that clash move on to the next
level. The number of set bits before a key's own is its slot, and the slot
holds the document's offset, its length and a 64-bit fingerprint. A lookup
touches a few bits and one slot, whatever the size of the shard.

Spark writes the shards through its text writer with a zero byte as separator:
every stretch of bytes handed over ends in a zero byte (the high byte of an
end id, or of the trailer's last number), which the separator puts back. So
files land in any store Spark can write to, and Spark's commit protocol keeps
lost or repeated tasks out of them.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm.words import MIX, STEP, mixed
from sightline.session import stored

SHARD_BYTES = 64 << 20
#: Words a worker remembers, by their size in memory, and what one takes besides its bytes.
REMEMBERED_BYTES = 64 << 20
ENTRY_BYTES = 160
#: Characters of text whose words are held at once.
TEXT_AT_ONCE = 1 << 20
#: ASCII punctuation and symbols but for the apostrophe, which can be part of a word's tokens.
MARKS = string.punctuation.replace("'", "").encode()
#: Tokens handed on at once when shards are read.
BATCH_TOKENS = 1 << 20
SHARD_LIST = "_shards"
TRAILER = ["first_doc", "n_docs", "n_tokens", "index_start", "n_levels", "width", "version"]
NO_ID = -(1 << 63)


class WordEncoder(dict):
    """Encodes texts word by word with a tokenizer that drops white space and case and marks the ends of words.

    Words are remembered. New ones are encoded many at a time.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.special = [text.encode() for text in special]
        self.mark, mark_id = max(special.items(), key=lambda item: item[1])
        self.marking, self.closing = np.zeros((2, self.tokenizer.get_vocab_size()), bool)
        self.marking[mark_id] = True
        self.closing[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.held = 0

    def remember(self, words: list[bytes], ids: list[bytes]) -> None:
        self.update(zip(words, ids))
        self.held += sum(map(len, words)) + sum(map(len, ids)) + ENTRY_BYTES * len(words)

    def learn(self, texts: list[list[bytes]]) -> None:
        if self.held >= REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        new = list(set().union(*texts) - self.keys())
        whole = b" ".join(new)
        odd = [word for word in new if any(s in word for s in self.special)] if any(s in whole for s in self.special) else []
        self.remember(odd, [np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, self.kind).tobytes() for w in odd])
        # Marks at the end of a word are tokens of their own, so a word met before needs no encoding for new marks.
        stems = {word: word.rstrip(MARKS) for word in new if word not in self}
        whole = {word: stem if stem[-1:].isalnum() else word for word, stem in stems.items()}
        self.encode_words(list((set(whole.values()) | {word[len(stem) :] for word, stem in whole.items()}) - self.keys() - {b""}))
        marked = [word for word, stem in whole.items() if stem != word]
        self.remember(marked, [self[whole[word]] + self[word[len(whole[word]) :]] for word in marked])

    def encode_words(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        # A word of Latin letters is a single piece, whose last token says that it is the last.
        plain = [text.lower().isalpha() and max(text) < "\u0250" for text in texts]
        self.encode_joined([text for text, p in zip(texts, plain) if p], " ", self.closing, 0)
        self.encode_joined([text for text, p in zip(texts, plain) if not p], self.mark, self.marking, 1)

    def encode_joined(self, texts: list[str], mark: str, ends_at: np.ndarray, dropped: int) -> None:
        """Encode texts with ``mark`` between them; ``ends_at`` tells the tokens that end a text, of which ``dropped`` are left out."""
        for k in range(0, len(texts), 10_000):
            some = texts[k : k + 10_000]
            joined = [mark.join(some[j : j + 500]) + mark for j in range(0, len(some), 500)]
            ids = np.concatenate([np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            packed, width = ids.tobytes(), self.kind.itemsize
            ends = ((np.flatnonzero(ends_at[ids]) + 1) * width).tolist()
            assert len(ends) == len(some), "every word must end in one token that says so"
            self.remember([text.encode() for text in some], [packed[a : b - dropped * width] for a, b in zip([0, *ends], ends)])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        groups = np.cumsum([len(text) for text in texts]) // TEXT_AT_ONCE
        for _, some in groupby(zip(groups.tolist(), texts), key=lambda item: item[0]):
            words = [text.encode().lower().split() for _, text in some]
            self.learn(words)
            yield from (b"".join(map(self.__getitem__, w)) for w in words)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class PerfectHash:
    """Maps each of ``n`` distinct keys to its own slot below ``n``."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits) for bits in levels]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * int(STEP) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no level has a bit. A key that was not built in may get any slot."""
        out = np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            at = self.place(keys[open_], level, len(bits))
            hit = bits[at]
            out[open_[hit]] = self.before[level] + self.ranks[level][at[hit]] - 1
        return out


def key_of(doc_ids: np.ndarray) -> np.ndarray:
    """Ids as evenly spread 64-bit keys, one to one."""
    return mixed(doc_ids.astype(np.int64).view(np.uint64) * STEP)


def id_of(keys: np.ndarray) -> np.ndarray:
    """The ids behind keys of :func:`key_of`."""
    keys = keys ^ (keys >> np.uint64(31)) ^ (keys >> np.uint64(62))
    keys = keys * np.uint64(pow(int(MIX), -1, 1 << 64))
    keys = keys ^ (keys >> np.uint64(30)) ^ (keys >> np.uint64(60))
    return (keys * np.uint64(pow(int(STEP), -1, 1 << 64))).view(np.int64)


class Shard:
    """A shard file in memory."""

    def __init__(self, content: bytes):
        trailer = np.frombuffer(content[-8 * len(TRAILER) :], "<i8").tolist()
        self.info = dict(zip(TRAILER, trailer))
        n, at = self.info["n_docs"], self.info["index_start"]
        self.content, self.kind = content, np.dtype(f"<u{self.info['width']}")
        columns = np.frombuffer(content, "<u8", 3 * n, at).reshape(3, n)
        self.offsets, self.lengths, self.fingerprints = columns
        at += columns.nbytes
        sizes = np.frombuffer(content, "<u8", self.info["n_levels"], at)
        at += sizes.nbytes
        levels = []
        for size in sizes.tolist():
            levels.append(np.unpackbits(np.frombuffer(content, np.uint8, size // 8, at)).astype(bool))
            at += size // 8
        self.hash = PerfectHash(levels)

    @staticmethod
    def index(doc_ids: list[int], lengths: list[int], width: int) -> bytes:
        """Index and trailer for documents stored in this order."""
        keys, n_tokens = key_of(np.array(doc_ids, np.int64)), np.array(lengths, np.uint64)
        offsets = np.cumsum(n_tokens) - n_tokens
        found = PerfectHash.build(keys)
        columns = np.zeros((3, len(keys)), "<u8")
        columns[:, found.slots(keys)] = offsets, n_tokens, keys
        total = int(n_tokens.sum())
        trailer = np.array([doc_ids[0], len(keys), total, total * width, len(found.levels), width, 1], "<i8")
        sizes = np.array([len(bits) for bits in found.levels], "<u8")
        return b"".join([columns.tobytes(), sizes.tobytes(), *(np.packbits(bits).tobytes() for bits in found.levels), trailer.tobytes()])

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the documents, and whether the shard has them."""
        keys = key_of(doc_ids)
        slots = self.hash.slots(keys)
        return slots, (slots >= 0) & (self.fingerprints[slots] == keys)

    def ids(self, slot: int) -> np.ndarray:
        """The ids stored at a slot."""
        return np.frombuffer(self.content, self.kind, int(self.lengths[slot]), int(self.offsets[slot]) * self.kind.itemsize)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every text and write the shards to the new folder ``path``.

    Rows with the same ``doc_id`` are one document, their texts in order, each
    with its end id; a null id is kept and comes first. A null text is the end
    id alone. An empty table writes no shards. A table beside the shards lists them.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], encoder.kind if end_id < 256 else "<u4")
        doc_ids: list[int] = []
        lengths: list[int] = []
        out = lambda stretches: pa.RecordBatch.from_arrays([pa.array([s[:-1] for s in stretches], pa.binary())], ["bytes"])
        for batch in batches:
            stretches = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = np.append(np.frombuffer(ids, encoder.kind), end).astype(end.dtype)
                if doc_ids and doc_ids[-1] == doc_id:
                    lengths[-1] += len(ids)
                else:
                    doc_ids.append(doc_id)
                    lengths.append(len(ids))
                stretches.append(ids.tobytes())
            if stretches:
                yield out(stretches)
        if doc_ids:
            yield out([Shard.index(doc_ids, lengths, end.dtype.itemsize)])

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    stretches = ordered.mapInArrow(run, "bytes binary").select(F.col("bytes").cast("string"))
    stretches.write.option("lineSep", "\0").option("compression", "none").text(path)
    write_shard_list(spark, path)


def shard_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(paths).filter("length > 0")
    return files.withColumn("file", F.element_at(F.split("path", "/"), -1))


def write_shard_list(spark: SparkSession, path: str) -> None:
    """One row a shard: file, first document, tokens, its number by first document, and all tokens before it."""
    trailer = F.expr(f"substring(content, -{8 * len(TRAILER)})")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            infos = [dict(zip(TRAILER, np.frombuffer(t.as_py(), "<i8").tolist())) for t in batch.column(1)]
            columns = [pa.array([i[name] for i in infos], pa.int64()) for name in ("first_doc", "n_tokens")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["file", "first_doc", "n_tokens"])

    shards = shard_files(spark, path).select("file", trailer.alias("trailer")).mapInArrow(run, "file string, first_doc long, n_tokens long")
    in_order = Window.orderBy("first_doc")
    shards.select(
        "*", (F.row_number().over(in_order) - 1).alias("shard"), (F.sum("n_tokens").over(in_order) - F.col("n_tokens")).alias("before"),
    ).write.parquet(f"{path}/{SHARD_LIST}")


def shard_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{SHARD_LIST}")


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Every document of the shards: ``doc_id, start, n_tokens, ids_crc32``, and ``ids`` unless left out.

    ``start`` counts the ids of all documents before it; the checksum and
    ``ids`` take the ids as little-endian 32-bit numbers.
    """
    names = ["file", "doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                shard = Shard(content.as_py())
                slots = np.argsort(shard.offsets)
                doc_ids = id_of(shard.fingerprints[slots])
                for some in np.array_split(np.arange(len(slots)), -(-shard.info["n_tokens"] // BATCH_TOKENS)):
                    found = [shard.ids(slot).astype("<u4").tobytes() for slot in slots[some]]
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(file, len(some)), pa.array(doc_ids[some], mask=doc_ids[some] == NO_ID), pa.array(shard.offsets[slots[some]].astype(np.int64)),
                        pa.array(shard.lengths[slots[some]].astype(np.int64)), pa.array(map(zlib.crc32, found), pa.int64()),
                        pa.array(found if ids else [None] * len(found), pa.binary()),
                    ], schema=pa.schema(zip(names, types)))

    rows = shard_files(spark, path).select("file", "content").mapInArrow(
        run, "file string, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    found = rows.join(shard_list(spark, path).select("file", "before"), "file").withColumn("start", F.col("start") + F.col("before"))
    return found.select(*names[1 : None if ids else -1])


def fetch_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Keyed access: ``doc_id, ids`` of the documents named in ``wanted.doc_id``.

    Each id belongs to the one shard whose range holds it, and only shards with
    a wanted id are opened. Eight bytes a shard reach the driver and every task.
    Ids that no shard has give no row, and repeated ids give one row each.
    """
    shards = shard_list(spark, path)
    firsts = shards.orderBy("shard").select("first_doc").toArrow().column(0).to_numpy()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(firsts, batch.column(0).to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), batch.column(0)], ["shard", "doc_id"])

    def look_up(keys: pa.Table, files: pa.Table) -> pa.Table:
        out: list[tuple[int, bytes]] = []
        if keys.num_rows and files.num_rows:
            shard, doc_ids = Shard(files.column("content")[0].as_py()), keys.column("doc_id").to_numpy()
            slots, there = shard.find(doc_ids)
            out = [(d, shard.ids(s).astype("<u4").tobytes()) for d, s, ok in zip(doc_ids.tolist(), slots, there) if ok]
        ids = np.array([d for d, _ in out], np.int64)
        return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), "ids": pa.array([b for _, b in out], pa.binary())})

    keys = stored(wanted.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")).mapInArrow(route, "shard int, doc_id long"), "wanted")
    needed = shards.join(keys.select("shard").distinct(), "shard").select("file", "shard")
    names = [row.file for row in needed.select("file").collect()]
    if not names:
        return spark.createDataFrame([], "doc_id long, ids binary")
    files = shard_files(spark, [f"{path}/{name}" for name in names]).join(F.broadcast(needed), "file").select("shard", "content")
    return keys.groupBy("shard").cogroup(files.groupBy("shard")).applyInArrow(look_up, "doc_id long, ids binary")
