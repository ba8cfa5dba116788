"""Row ids must not depend on the number of cores, which can change during a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicstar.llm import exact_dedup, mixing, repeated_passages, simhash
from civicstar.llm.rows import ROW, with_row_id
from civicstar.session import freeze, work_path

PARALLELISM = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture
def docs(spark):
    """Texts made up for the test: each third one is a copy, in files that are read together or apart."""
    texts = [(i, " ".join(f"w{(i - i % 3 // 2) * k}" for k in range(1, 150)), "ab"[i % 2]) for i in range(90)]
    yield freeze(spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(7))
    spark.conf.unset(PARALLELISM)


def under(spark, cores, run):
    spark.conf.set(PARALLELISM, cores)
    return run()


def test_ids_do_not_depend_on_splits(spark, docs):
    first, second = (
        under(spark, n, lambda: {r.doc_id: r[ROW] for r in with_row_id(docs).collect()}) for n in (1, 64)
    )
    assert first == second and len(set(first.values())) == 90


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_duplicates,
        exact_dedup.drop_exact_duplicates,
        simhash.drop_near_duplicates,
        mixing.mix_documents,
        repeated_passages.remove_repeated_passages,
    ],
)
def test_cores_may_change_between_reads(spark, docs, operator):
    def rows(frame):
        return sorted(map(str, frame.drop(ROW, "__order").collect()))

    want = under(spark, 1, lambda: rows(operator(docs)))
    begun = under(spark, 1, lambda: operator(docs))
    assert under(spark, 64, lambda: rows(begun)) == want


def test_ids_of_other_frames(spark, docs):
    path = work_path(spark, "a b%20+é")
    docs.write.parquet(path)
    twice = spark.read.parquet(path, path)
    several = docs.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(3))))
    some = spark.read.parquet(path).select("doc_id").where("doc_id < 50")
    for frame, count in ((twice, 180), (several, 270), (some, 50), (spark.range(30), 30)):
        got = with_row_id(frame)
        assert got.columns == [*frame.columns, ROW]
        assert got.count() == got.select(ROW).distinct().count() == count
