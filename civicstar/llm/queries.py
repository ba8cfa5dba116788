"""The corpus operators over the tables of one folder, with production settings.

Each function takes a session and a folder and returns one row per document,
vector or conversation.  Long outputs are reduced to counts and checksums, so
that two runs can be compared without storing texts or tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm import (
    byte_bpe,
    chat,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    mixing,
    quality,
    repeated_passages,
    repeated_windows,
    search,
    sharding,
    simhash,
    token_files,
)
from civicstar.session import work_path

SHARDS = 8
END_ID = 1


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or in that of `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id", "kept"
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and checksums of every document, encoded and decoded again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encoding_digests(read(spark, sf_dir, "documents"), ranks).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have near-equal bytes."""
    return sharding.assign_shards(read(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    return exact_dedup.exact_duplicates(read(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mixture takes of every document."""
    return mixing.plan_mixture(read(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from those not held out."""
    docs = read(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    return repeated_passages.remove_repeated_passages(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place and checksum of every document in a token file, read back from it."""
    path = work_path(spark, "tokens")
    definition = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_file(read(spark, sf_dir, "documents"), path, definition, END_ID)
    return token_files.read_token_file(spark.read.parquet(path), with_ids=False)


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as text."""
    return chat.format_conversations(read(spark, sf_dir, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every vector among those with its label."""
    return embedding_dedup.near_embeddings(read(spark, sf_dir, "embeddings"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each text filter removes in every order of the five, per source."""
    return filter_audit.audit_filters(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search.rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def documents_without_copied_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_windows.remove_repeated_windows(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256"
    )
