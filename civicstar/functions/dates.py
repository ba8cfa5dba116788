"""Day-first dates delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/four-digit year, day and month with one or two digits.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_day_first_date(c: Column, name: str = "date", strict: bool = True) -> Column:
    """Parse 'd/M/yyyy' text ('05/03/2019' or '5/3/2019') into a date.

    NULL stays NULL.  Other text that is not a real calendar date (such as
    '31/02/2020' or '2019-03-05') raises an error when ``strict``, else NULL.
    """
    parsed = F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable date in {name}: "), c)),
    ).otherwise(parsed)


def date_parts(c: Column) -> dict[str, Column]:
    """Day of month, month and year of a date column, as ints."""
    return {
        "dia": F.dayofmonth(c).cast("int"),
        "mes": F.month(c).cast("int"),
        "anio": F.year(c).cast("int"),
    }
