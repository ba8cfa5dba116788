"""Property tests on generated rows, each example checked in one Spark job."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicstar.functions import clean_text
from civicstar.operators import keep_first, sequential_ids

# Letters, accents and every kind of space or separator the cleaning must
# treat as whitespace, plus look-alikes it must keep.
ALPHABET = (
    "aAbZ\u00f1\u00d1\u00e9\u00c9\u00e7\u00df0 9-/|"
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    "\u200b\u180e\ufeff"
)
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=40)


def python_clean(v):
    v = "nan" if v is None else v
    return re.sub(r"\s+", " ", v.lower()).strip()


@settings(max_examples=8, deadline=None)
@given(texts)
def test_clean_text_matches_python_whitespace_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    once = df.select("i", clean_text(F.col("v")).alias("c"))
    twice = once.select("i", "c", clean_text(F.col("c")).alias("cc"))
    got = {r["i"]: (r["c"], r["cc"]) for r in twice.collect()}
    for i, v in enumerate(values):
        assert got[i][0] == python_clean(v), (v, got[i][0])
        assert got[i][1] == got[i][0]


rows = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["A", "a", None, " A"]), st.integers(0, 5)),
    min_size=1, max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(rows, st.integers(1, 7), st.randoms())
def test_keep_first_is_order_free_and_idempotent(spark, data, parts, rnd):
    numbered = [(k, s, v, line) for line, (k, s, v) in enumerate(data, start=1)]
    shuffled = list(numbered)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k int, s string, v int, source_line long").repartition(parts)
    first = keep_first(df, ["k", "s"])
    got = sorted(map(tuple, first.collect()), key=str)
    expected = {}
    for k, s, v, line in numbered:
        expected.setdefault((k, s), (k, s, v, line))
    assert got == sorted(expected.values(), key=str)
    assert sorted(map(tuple, keep_first(first, ["k", "s"]).collect()), key=str) == got


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 300), st.integers(1, 9))
def test_sequential_ids_are_exactly_one_to_n(spark, n, parts):
    lines = list(range(1, n + 1))
    random.Random(n).shuffle(lines)
    df = spark.createDataFrame([("f", x * 2) for x in lines], "source_file string, source_line long").repartition(parts)
    got = sorted((r["source_line"], r["_id"]) for r in sequential_ids(df, ["source_file", "source_line"], "_id").collect())
    assert got == [(2 * i, i) for i in range(1, n + 1)]
