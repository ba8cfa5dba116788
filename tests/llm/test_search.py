"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from civicstar.llm import search
from civicstar.session import freeze
from tests.llm.samples import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plainly(texts, queries, best=10) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in texts]
    total = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    found = []
    for item, query in queries:
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * total // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(query)
            )
            if score:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize(("first", "shard"), [(1, 7), (64, 10_000)])
def test_ranking_is_that_of_all_scores(spark, monkeypatch, first, shard):
    monkeypatch.setattr(search, "_FIRST_READ", first)
    monkeypatch.setattr(search, "BLOCK_BYTES", 600)
    rng = random.Random(first)
    words = [f"{rng.choice('aeiouñ')}{k}" for k in range(60)]
    text = lambda n: rng.choice([" ", "-", "\x01"]).join(words[min(int(rng.expovariate(0.1)), 59)] for _ in range(n))
    texts = odd_texts() + [(1000 + i, text(rng.randint(1, 80))) for i in range(150)]
    queries = [(k, text(rng.randint(1, 30))) for k in range(12)]
    queries += [(20, "ALFA beta Alfa"), (21, None), (22, "nowhere"), (None, "omega x"), (23, ""), (24, "ÑANDÚ Ñandú")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        got = search.rank_documents(documents(spark, texts), asked).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == plainly(texts, queries)


def test_nothing_to_search(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "item_id string, text string")
    assert search.rank_documents(docs, none).count() == 0
    some = spark.createDataFrame([("a", "alfa")], "item_id string, text string")
    assert search.rank_documents(freeze(docs.where("doc_id < 0")), some).count() == 0
    assert search.rank_documents(docs, some).count() == 10
