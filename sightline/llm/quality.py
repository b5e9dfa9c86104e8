"""Quality rules as a bitmask ledger.

Every document is measured once and every rule is evaluated once; the ledger
keeps the measurements and one failure bit per rule. A policy is a named,
versioned choice of rules, so a new policy needs no new pass over the text:
it is one bitwise AND. What each rule costs (an ablation) comes from counts
per distinct bit pattern, of which there are few however many documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = re.compile(r"[#*$%&|<>]")
MEASURES = {
    "n_words": "words between ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words covered by a three-word window that occurs twice or more",
}

#: Failure conditions in the order of their bits. New rules go to the end, so stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 14 * n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """Rules a document must not fail."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, where, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    hit = np.r_[count[where] > 1, False, False]
    return int((hit | np.r_[False, hit[:-1]] | np.r_[False, False, hit[:-2]]).sum())


def measure_text(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (
        len(words), len(joined.decode()), len(SYMBOLS.findall(text)),
        len(lines), len(lines) - len(set(lines)), repeated_words(words),
    )


def build_ledger(docs: DataFrame, rows: bool = False) -> DataFrame:
    """``doc_id``, the measurements, and ``failures`` with one bit per rule of ``RULES``.

    One row per row of ``docs``; a null text counts as empty and fails on its
    number of words. Columns other than ``doc_id`` and ``text`` are not read,
    unless ``rows`` asks for the whole row as a struct ``row`` beside its figures.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = np.array([measure_text(t.as_py() or "") for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, figures.T), *batch.columns[2:]], ["doc_id", *MEASURES, *batch.schema.names[2:]])

    whole = [F.struct(*docs.columns).alias("row")] if rows else []
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *whole)
    schema = StructType([StructField(name, LongType()) for name in ("doc_id", *MEASURES)] + read.schema.fields[2:])
    measures = read.mapInArrow(measured, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measures.withColumn("failures", failures.cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask())) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that fail nothing else.

    ``rule, failed, failed_alone``; the second number is what dropping the rule would let in.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask())).alias("bits")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in policy.rules
    ]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))
    )
