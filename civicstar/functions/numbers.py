"""Numbers delivered as text: decimal commas, postal codes, log scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after commas became points: optional surrounding
# spaces, optional sign, digits with at most one point, optional exponent.
# The guard matters because Spark's own cast also accepts '1d', 'inf', ...
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_SIGNED_INTEGER = r"^[+-]?\d+$"
_DIGITS = r"^\d+$"
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def lenient_decimal_comma(c: Column) -> Column:
    """Read decimal-comma text as a double; anything not a plain number is NULL.

    Every ',' becomes '.', so a thousands separator ('1.234,5') is invalid.
    """
    text = F.translate(c, ",", ".")
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"),
    )


def strict_decimal_comma(c: Column, name: str = "value") -> Column:
    """As :func:`lenient_decimal_comma`, but non-null text that fails to parse
    raises an error when the column is evaluated."""
    parsed = lenient_decimal_comma(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable number in {name}: "), c)),
    ).otherwise(parsed)


def integer_text(c: Column, signed: bool = True) -> Column:
    """Text that is, after trimming, digits (with an optional sign when
    ``signed``) as a bigint; leading zeros are dropped, anything else is NULL."""
    trimmed = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_SIGNED_INTEGER if signed else _DIGITS), trimmed.try_cast("bigint"))


def log_scale(c: Column, sentinels: tuple = (0, -1)) -> Column:
    """ln(1 + x) as a double after sentinel removal.

    NULL, the sentinels (0 and -1 mean "unknown") and values below -1 give
    NULL; Spark's ``log1p`` already returns NULL at or below -1.
    """
    x = c.cast("double")
    return F.when(~x.isin(*sentinels), F.log1p(x))
