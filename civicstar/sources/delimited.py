"""Header-first delimited export that reads back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType


def _write_options(sep: str, encoding: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        # Inner quotes are doubled, as in RFC 4180.
        "escape": '"',
        "escapeQuotes": "true",
        # Values keep their leading and trailing blanks (Spark trims on write
        # by default).
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "dateFormat": "yyyy-MM-dd",
        "encoding": encoding,
    }


def write_delimited(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Write ``df`` as a folder of header-first delimited text files.

    Fields holding the separator, a quote or a line break are quoted and inner
    quotes doubled; NULL is an empty field; dates are yyyy-MM-dd and doubles
    keep their shortest exact form.  Nested columns must be stringified first.
    Characters that ``encoding`` lacks become '?'.
    """
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            raise ValueError(f"column {f.name} is nested; stringify it before a delimited export")
    df.write.mode("errorifexists").options(**_write_options(sep, encoding)).csv(path)


def read_delimited_export(spark: SparkSession, path: str, schema: StructType,
                          sep: str = ",") -> DataFrame:
    """Read a folder written by :func:`write_delimited` with the given schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_and_read_back(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write ``df`` to ``path`` and return the folder read back with ``df``'s schema."""
    write_delimited(df, path, sep)
    return read_delimited_export(df.sparkSession, path, df.schema, sep)
