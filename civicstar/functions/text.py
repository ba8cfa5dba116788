"""Text normalisation and stringification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# One run of Unicode whitespace: Java's Unicode-aware \s plus the four
# information separators U+001C..U+001F, which Python's str.isspace() also
# counts.  Tabs and no-break spaces are included.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def clean_text(c: Column, null_text: str | None = "nan") -> Column:
    """Lower-case, collapse each whitespace run to one space, trim the ends.

    A NULL becomes ``null_text`` first (so it is cleaned like any other
    value); pass ``None`` to keep NULLs.  Accents and Unicode forms are kept.
    """
    base = c if null_text is None else F.coalesce(c, F.lit(null_text))
    return F.trim(F.regexp_replace(F.lower(base), WHITESPACE_RUN, " "))


def stringify(c: Column, data_type: DataType) -> Column:
    """Render any value as text: lists, maps and structs as compact JSON."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    if isinstance(data_type, StringType):
        return c
    return c.cast("string")
