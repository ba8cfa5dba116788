"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicstar.functions import (
    clean_text,
    integer_text,
    lenient_decimal_comma,
    log_scale,
    null_if_token,
    parse_day_first_date,
    stringify,
    strict_decimal_comma,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_lenient_decimal_comma(spark):
    df = one_col(spark, ["440123,5", "1.234,5", "abc", "1d", None, " 7,25 ", "-3", "inf", "s/d", ",5"])
    got = [r[0] for r in df.select(lenient_decimal_comma(F.col("v"))).collect()]
    assert got == [440123.5, None, None, None, None, 7.25, -3.0, None, None, 0.5]


def test_strict_decimal_comma_fails_on_text(spark):
    ok = one_col(spark, ["12,5", None, "8"]).select(strict_decimal_comma(F.col("v")))
    assert [r[0] for r in ok.collect()] == [12.5, None, 8.0]
    bad = one_col(spark, ["abc"]).select(strict_decimal_comma(F.col("v"), "area"))
    with pytest.raises(Exception, match="unparseable number in area"):
        bad.collect()


def test_day_first_dates(spark):
    df = one_col(spark, ["01/02/2020", "1/2/2020", None])
    got = [r[0] for r in df.select(parse_day_first_date(F.col("v"))).collect()]
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None]
    for bad in ("31/02/2020", "2020-02-01", "1/2/20"):
        with pytest.raises(Exception, match="unparseable date"):
            one_col(spark, [bad]).select(parse_day_first_date(F.col("v"))).collect()


def test_log_scale_sentinels(spark):
    df = one_col(spark, [0.0, -1.0, -2.0, -0.5, 1.0, 9.0, None], "double")
    got = [r[0] for r in df.select(log_scale(F.col("v"))).collect()]
    assert got[:3] == [None, None, None] and got[-1] is None
    assert [round(x, 6) for x in got[3:6]] == [round(math.log(0.5), 6), round(math.log(2), 6), round(math.log(10), 6)]


def test_clean_text_whitespace_and_case(spark):
    df = one_col(spark, ["\tBAR  PEÑA\n", None, "  a \u001cb  ", "É"])
    got = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]
    assert got == ["bar peña", "nan", "a b", "é"]


def test_null_tokens_exact(spark):
    df = one_col(spark, ["NA", " NA", "na", "", "#N/A N/A", "x", None])
    got = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert got == [None, " NA", "na", None, None, "x", None]


def test_postal_code_number(spark):
    df = one_col(spark, ["28001", " 007 ", "NA", "", "28 001", "+5", None, "-3"])
    got = [r[0] for r in df.select(integer_text(F.col("v"))).collect()]
    assert got == [28001, 7, None, None, None, 5, None, -3]
    digits = [r[0] for r in df.select(integer_text(F.col("v"), signed=False)).collect()]
    assert digits == [28001, 7, None, None, None, None, None, None]


def test_stringify_nested_as_compact_json(spark):
    df = spark.createDataFrame([(["A", "B"], {"$date": "2009-04-01T00:00:00.000-0700"}), ([], None)],
                               "a array<string>, s struct<`$date`: string>")
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(stringify(F.col("a"), types["a"]), stringify(F.col("s"), types["s"])).collect()
    assert rows[0][0] == '["A","B"]' and rows[0][1] == '{"$date":"2009-04-01T00:00:00.000-0700"}'
    assert rows[1][0] == "[]" and rows[1][1] is None
