"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from civicstar.llm.rows import ascii_lower
from civicstar.session import freeze, work_path
from civicstar.sources.warehouse import list_folders
from tests.llm.samples import documents, odd_texts


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shared = work_path(spark, "any").rsplit("/", 1)[0]
    before = set(list_folders(spark, shared))
    result = corpus_pipeline.run(spark, folder)
    left = set(list_folders(spark, shared)) - before
    assert len(left) == len(corpus_pipeline.STAGES) - 1 and all(name.startswith("corpus-") for name in left)
    tokens = freeze(result)
    assert tokens.columns == [*docs.columns, "n_tokens", "ids", "decoded_sha256"]
    own = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    assert tokens.where(~F.col("decoded_sha256").eqNullSafe(own)).count() == 0
    texts = tokens.select("doc_id", ascii_lower(F.col("text")).alias("t")).distinct()
    assert texts.count() == texts.select("t").distinct().count() > 0
    poor = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0")
    # A few poor documents may pass: the classifier learns from some forty of them here.
    assert tokens.join(poor, "doc_id", "left_semi").select("doc_id").distinct().count() < 0.1 * poor.count()
    assert tokens.groupBy("doc_id").count().where("count > 3").count() == 0


def test_stages_keep_columns_and_bear_odd_rows(spark, data_root):
    for docs in (documents(spark, odd_texts()), freeze(documents(spark, odd_texts()).where("doc_id < 0"))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = freeze(stage(spark, docs, f"{data_root}/sf0.001"))
            assert after.columns == docs.columns
            docs = after
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_tokens_give_back_the_texts(spark):
    docs = documents(spark, odd_texts()).withColumn("decoded", F.lit("own column"))
    got = corpus_pipeline.encode_texts(spark, docs, "")
    assert got.where("decoded = 'own column'").count() == docs.count()
    own = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    assert got.where(F.col("decoded_sha256") == own).count() == docs.count()
