"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import (
    bpe, language_model, manifest, neighbours, ngram_join, packing, passages, quality, sharding, token_counts, token_files, whitening,
)
from sightline.session import new_folder

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double, "
    "exact_deviation decimal(38,0)"
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row a piece."""
    return packing.pack(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text and the text decoded from them, as counts and checksums."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(read_documents(spark, folder), path), path)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, with the verdicts of the base and the standard policy."""
    ledger = quality.build_ledger(read_documents(spark, folder))
    return ledger.withColumn("base_failed", quality.fails(quality.BASE)).withColumn("kept", ~quality.fails(quality.STANDARD))


def quality_rule_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What every rule of the standard policy costs: documents that fail it, and those that fail nothing else."""
    return quality.ablation(quality.build_ledger(read_documents(spark, folder)), quality.STANDARD)


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and returns what the files hold of each document."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path, ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 4096-token context."""
    counts = token_counts.count_tokens(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return ngram_join.near_duplicates(read_documents(spark, folder), size=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing 50-byte strings that earlier documents hold leaves of every document."""
    cut = passages.remove_repeated_passages(read_documents(spark, folder), length=50)
    return cut.select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, s) -> n + s.length)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under word frequencies and under the attention model."""
    return language_model.score_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 components of most variance, one row a component.

    ``deviation`` is null where it does not fit a long (with 64 dimensions, from a
    few million vectors on); ``exact_deviation`` always holds it.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    model = whitening.fit(vectors, components=32)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    error = whitening.identity_error(vectors, model)
    share = F.array(*map(F.lit, model.explained.tolist()))
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "entry"))
    return rows.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        F.col("entry").alias("whitened"), F.element_at(share, F.col("k") + 1).alias("explained"), F.lit(error).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, and a test of them: where five divides the checksum
    of the id, the proof is checked against a row whose text was lower-cased."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "doc_id", "source", manifest.row_digest(*others, F.col("text")).alias("leaf"),
        F.when(chosen, manifest.row_digest(*others, lowered)).alias("tampered"),
    )
    rows = manifest.prove(leaves).select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("proof")).alias("proof_sha256"),
        manifest.fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.place_documents(read_documents(spark, folder), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
