"""Type inference for columns, as readers of delimited files do it.

One aggregate looks at every value of every column, for all files at once: a
column whose values are all whole numbers is a bigint, one whose values are all
numbers a double, and any other value makes it text.  Missing values never
change a type; a column without any value is a double.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.functions.numbers import NUMBER_PATTERN

_WHOLE = r"^\s*[+-]?\d+\s*$"
# From the narrowest type to the widest; each holds all values of those before.
_TYPES = ("bigint", "double", "string")


def _width(value: Column) -> Column:
    """Place in ``_TYPES`` of the narrowest type that holds a text value; NULL for NULL."""
    whole = value.rlike(_WHOLE) & F.regexp_replace(value, r"\s", "").try_cast("bigint").isNotNull()
    return F.when(whole, 0).when(value.rlike(NUMBER_PATTERN), 1).when(value.isNotNull(), 2)


def column_types(df: DataFrame, by: Sequence[str] = ("source_file",), exclude: Iterable[str] = SOURCE_COLUMNS) -> DataFrame:
    """One row per ``by`` group and column: its name as ``column``, its ``type``
    and the number of its values as ``non_null``.

    Columns that are no text count with the text they would have in a file.
    """
    skip = {*exclude, *by}
    found = []
    for f in df.schema.fields:
        if f.name not in skip:
            value = F.col(f.name).cast("string")
            wide = F.element_at(F.array(*map(F.lit, _TYPES)), F.coalesce(F.max(_width(value)), F.lit(1)) + 1)
            found.append(F.struct(F.lit(f.name).alias("column"), wide.alias("type"), F.count(value).alias("non_null")))
    return df.groupBy(*by).agg(F.array(*found).alias("__columns")).select(*by, F.inline("__columns"))


def inferred_types(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS) -> dict[str, str]:
    """Column name -> 'bigint', 'double' or 'string' for the text columns."""
    skip = set(exclude)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]
    return {r["column"]: r["type"] for r in column_types(df.select(*texts), ()).collect()} if texts else {}


def infer_types(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS) -> DataFrame:
    """Cast each text column to the type :func:`inferred_types` picks."""
    types = inferred_types(df, exclude)
    casts = {c: F.regexp_replace(c, r"^\s+|\s+$", "").cast(t) for c, t in types.items() if t != "string"}
    return df.withColumns(casts) if casts else df
