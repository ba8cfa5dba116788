"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from civicstar.functions.dates import date_parts, parse_day_first_date
from civicstar.functions.nulls import NULL_TOKENS, SOURCE_COLUMNS, null_if_token, nullify_tokens
from civicstar.functions.numbers import (
    NUMBER_PATTERN,
    integer_text,
    lenient_decimal_comma,
    log_scale,
    strict_decimal_comma,
)
from civicstar.functions.text import WHITESPACE_RUN, clean_text, stringify

__all__ = [
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "SOURCE_COLUMNS",
    "WHITESPACE_RUN",
    "clean_text",
    "date_parts",
    "integer_text",
    "lenient_decimal_comma",
    "log_scale",
    "null_if_token",
    "nullify_tokens",
    "parse_day_first_date",
    "stringify",
    "strict_decimal_comma",
]
