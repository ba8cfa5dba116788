"""Operators against brute-force or hand-derived results on small rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicstar.operators import (
    consolidate,
    infer_types,
    drop_sparse_columns,
    duplicate_audit,
    extreme_group,
    join_with_suffixes,
    keep_first,
    null_profile,
    pruning_audit,
    sequential_ids,
    sum_by,
)
from civicstar.plans.catalogue import impute_zero_with_mean


def test_sparse_columns_rule(spark):
    rows = [(1, 1, 1, None), (2, 2, None, None), (3, None, None, None), (4, None, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    assert drop_sparse_columns(df, ()).columns == ["a", "b"]
    audit = pruning_audit(df.withColumn("source_file", F.lit("f")), ["f", "absent"], exclude=("source_file",))
    got = {r["dataset"]: (r["lines"], r["columns_dropped"], r["cells_dropped"]) for r in audit.collect()}
    assert got == {"f": (4, 2, 8), "absent": (0, 0, 0)}
    prof = null_profile(df.withColumn("source_file", F.lit("f")), ["source_file"])
    assert {r["column"]: r["kept"] for r in prof.collect()} == {"a": True, "b": True, "c": False, "d": False}


def test_sparse_columns_empty_table_keeps_all(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert drop_sparse_columns(df, ()).columns == ["a", "b"]


def test_keep_first_null_safe_and_exact(spark):
    rows = [(7, "BAR", 1, "x"), (7, "BAR", 2, "y"), (7, "bar", 3, "z"), (7, None, 4, "p"), (7, None, 5, "q")]
    df = spark.createDataFrame(rows, "k long, sign string, source_line long, v string").repartition(4)
    got = sorted(r["source_line"] for r in keep_first(df, ["k", "sign"]).collect())
    assert got == [1, 3, 4]
    audit = duplicate_audit(df.withColumn("source_file", F.lit("f")), ["k", "sign"]).first()
    assert (audit["lines"], audit["kept"], audit["removed"]) == (5, 3, 2)


def test_join_with_suffixes_null_safe(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "id long, v string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (None, "z")], "id long, v string")
    joined = join_with_suffixes(left, right, ["id"])
    assert joined.columns == ["id", "v_x", "v_y"]
    assert joined.count() == 5
    assert join_with_suffixes(left, right, ["id"], null_safe=False).count() == 1


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(7)
    # A hot key (1) holding most right rows, a NULL key group and cold keys.
    right_rows = [(1 if rnd.random() < 0.6 else (None if rnd.random() < 0.2 else rnd.randint(2, 30)), i)
                  for i in range(600)]
    left_rows = [(k, f"t{k}-{j}") for k in [1, 2, 3, None, 99] for j in range(2)]
    left = spark.createDataFrame(left_rows, "id long, t string")
    right = spark.createDataFrame(right_rows, "id long, r long")
    plain = join_with_suffixes(left, right, ["id"])
    salted = join_with_suffixes(left, right, ["id"], salt_right=True, rows_per_split=50)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)
    brute = [(a, t, r) for (a, t) in left_rows for (b, r) in right_rows if a == b]
    assert salted.count() == len(brute)


def test_sequential_ids_ignore_partitioning(spark):
    rows = [("f", i * 3) for i in range(500)] + [("e", 5), ("g", 1)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "source_file string, source_line long").repartition(7)
    numbered = sequential_ids(df, ["source_file", "source_line"], "_id").collect()
    expected = {k: i + 1 for i, k in enumerate(sorted(rows))}
    assert {(r[0], r[1]): r[2] for r in numbered} == expected
    per_file = sequential_ids(df, ["source_file", "source_line"], "n", group="source_file").collect()
    assert sorted(r["n"] for r in per_file if r["source_file"] == "f") == list(range(1, 501))


def test_consolidate_distinct_by_name(spark):
    a = spark.createDataFrame([(1, "x", "a.csv", 1), (1, "x", "a.csv", 2)], "k int, v string, source_file string, source_line long")
    b = spark.createDataFrame([("x", 1, "b.csv", 1), (None, 2, "b.csv", 2)], "v string, k int, source_file string, source_line long")
    out = consolidate([a, b])
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "x"), (2, None)]


def test_area_sum_and_extremes(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), (None, 5.0), ("d", 1.0), ("c", 1.0)],
                               "k string, v double")
    report = sum_by(df, "k", "v", "total")
    assert {r[0]: r[1] for r in report.collect()} == {"a": 3.0, "b": 0.0, "d": 1.0, "c": 1.0}
    report2 = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("d", 1.0), ("c", 1.0)], "k string, total double")
    assert extreme_group(report2, "k", "total", True).first()["k"] == "a"
    assert extreme_group(report2, "k", "total", False).first()["k"] == "c"


def test_mean_imputation_truncates(spark):
    df = spark.createDataFrame([(0,), (100,), (203,), (None,)], "pageCount long")
    assert [r[0] for r in impute_zero_with_mean(df, "pageCount").collect()] == [151, 100, 203, None]
    zeros = spark.createDataFrame([(0,), (None,)], "pageCount long")
    assert [r[0] for r in impute_zero_with_mean(zeros, "pageCount").collect()] == [None, None]


def test_type_inference_after_null_tokens(spark):
    from civicstar.functions.nulls import nullify_tokens

    rows = [("007", "1.5", "x", "NA", "1d"), ("-3", "2", "y", "", "2"), (None, "NA", None, None, "3")]
    df = nullify_tokens(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), ())
    typed = infer_types(df, ())
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "double", "string", "double", "string"]
    assert [tuple(r) for r in typed.collect()] == [(7, 1.5, "x", None, "1d"), (-3, 2.0, "y", None, "2"),
                                                   (None, None, None, None, "3")]


def test_family_prefix_is_case_sensitive_and_must_match(spark):
    import pytest

    from civicstar.plans.audits import family_files
    from civicstar.plans.snapshots import consolidate_family

    files = spark.createDataFrame(
        [("Licencias_Locales_202104.csv", 3), ("Locales_202104.csv", 2), ("books.json", 1), ("Xbooks.json", 1)],
        "source_file string, lines long")
    got = sorted(map(tuple, family_files(files).collect()))
    assert got == [("Licencias_Locales", "Licencias_Locales_202104.csv", 3),
                   ("Locales", "Locales_202104.csv", 2), ("books", "books.json", 1)]
    assert family_files(files, ("Books",)).count() == 0
    lines = spark.createDataFrame([("a", "books.json", 1), ("a", "books.json", 2)],
                                  "v string, source_file string, source_line long")
    assert [tuple(r) for r in consolidate_family(lines, "books").collect()] == [("a",)]
    with pytest.raises(ValueError, match="no delivered file starts with 'Books'"):
        consolidate_family(lines, "Books")
