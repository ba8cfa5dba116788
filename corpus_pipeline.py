"""From raw documents to tokens: a training corpus in five stages.

Each stage takes the documents that the one before it kept and returns a table
of the same columns; the last adds the tokens and a checksum of the text that
they decode to.  `run` stores the result of each stage in the shared work
folder, so a lost executor costs one stage at most, and then deletes what the
stage stored on its way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from civicstar.llm.queries import read, tokenizer_file
from civicstar.session import frozen_until_done, work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the classifier, fitted to the folder's labels, finds poor."""
    return quality.drop_low_quality(docs, quality.fit_quality(docs, read(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents may repeat."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the tokens of every text, and `decoded_sha256` of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks, output="__decoded")
    return decoded.withColumn("decoded_sha256", F.sha2("__decoded", 256)).drop("__decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = work_path(spark, "corpus")
        with frozen_until_done(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
