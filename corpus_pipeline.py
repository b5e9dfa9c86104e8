"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``; its result is written as Parquet
and read again as the next stage's documents.

Rows are told apart by a key of their own, which the first stage writes with
them, and never by ``doc_id``, which may be null or repeat. Any other columns
come along, whatever their names. Keys ascend with ``doc_id``;
rows that share one follow in the order of the input, and those without one come
last. "Earlier" below means a smaller key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import ngram_join, packing, passages, quality
from sightline.llm.queries import tokenizer_file
from sightline.session import new_folder, stored

#: A passage of more than 50 words has at least this many bytes.
PASSAGE_BYTES = 100
ROW_KEY, REST = "__corpus_row", "__corpus_rest"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row. The keys hold from when the rows are written."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    placed = docs.select(whole, F.monotonically_increasing_id().alias("place"))
    ordered = placed.orderBy(F.col("row.doc_id").cast("long").asc_nulls_last(), "place")
    return ordered.select("row.*", F.monotonically_increasing_id().alias(ROW_KEY))


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` as they are if an earlier stage numbered them, else numbered and written."""
    return docs if ROW_KEY in docs.columns else stored(numbered(docs), "rows")


def by_key(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's key as its id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the standard quality policy, each row judged by its own text; number the rows.

    A null or empty text fails, having too few words.
    """
    ledger = quality.build_ledger(numbered(docs), rows=True)
    return ledger.filter(~quality.fails(quality.STANDARD)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the earliest.

    That is the one with the smallest id. Copies that share an id or have none
    are duplicates like any others. Texts without words, or null, all stay.
    """
    docs = with_keys(docs)
    groups = ngram_join.near_duplicates(by_key(docs), size=5, percent=80)
    return docs.join(groups.filter("doc_id = component_id").select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document already has; drop documents of which no text is left,
    those with an empty or null text included.

    Rows that share an id or have none are documents of their own: they lose
    what earlier rows have, and later rows lose what they have.
    """
    docs = with_keys(docs)
    cut = passages.remove_repeated_passages(by_key(docs), PASSAGE_BYTES).filter("size(spans) > 0")
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    cut = cut.select(F.col("doc_id").alias(ROW_KEY), F.coalesce(text, F.make_valid_utf8(F.col("kept").cast("string"))).alias(REST))
    rest = F.coalesce(REST, "text")
    joined = docs.join(cut, ROW_KEY, "left").withColumn("text", rest)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.filter(F.trim("text") != "").select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens. Every row is packed for itself, under its ``doc_id`` or null."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
