"""Missing-value markers in delivered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that delimited-file readers treat as missing (the common
# dataframe-library defaults).  Matching is exact: ' NA' or 'na' stay text.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "1.#IND",
    "1.#QNAN",
)

# Provenance columns every raw table carries: the delivered file's name and
# the record's position in it.  They are never cleaned, typed or pruned.
SOURCE_COLUMNS = ("source_file", "source_line")


_TOKEN_LIST_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def token_test(name: str) -> Column:
    """``<name> IN (tokens)`` as one expression (Spark plans it as a hash set);
    NULL for a NULL value."""
    return F.expr(f"{_quoted(name)} IN ({_TOKEN_LIST_SQL})")


def null_if_token_named(name: str) -> Column:
    """Column ``name`` with null tokens as NULL, built in one call."""
    q = _quoted(name)
    return F.expr(f"CASE WHEN {q} IN ({_TOKEN_LIST_SQL}) THEN NULL ELSE {q} END")


def null_if_token(c: Column) -> Column:
    """``c`` unless it is one of ``NULL_TOKENS`` (then NULL)."""
    return F.when(~F.array_contains(F.expr(f"array({_TOKEN_LIST_SQL})"), c), c)


def is_token(c: Column) -> Column:
    """True when ``c`` is a non-null text equal to a null token."""
    return c.isNotNull() & F.array_contains(F.expr(f"array({_TOKEN_LIST_SQL})"), c)


def nullify_tokens(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS) -> DataFrame:
    """Turn null tokens into NULL in every text column except ``exclude``."""
    skip = set(exclude)
    targets = {
        f.name: null_if_token_named(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in skip
    }
    return df.withColumns(targets) if targets else df
