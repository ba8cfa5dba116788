"""Grouped totals and their extreme groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, key: str, value: Column | str, out: str) -> DataFrame:
    """Sum of ``value`` per non-null ``key``; NULL values are ignored and a group
    whose values are all NULL totals 0.0.

    The group without a key is summed too and dropped afterwards, by its count:
    a filter on the key would run first and let bad values on such rows pass.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.groupBy(key)
        .agg(F.coalesce(F.sum(v), F.lit(0.0)).cast("double").alias(out), F.count(key).alias("__keyed"))
        .where("__keyed > 0")
        .drop("__keyed")
    )


def extreme_group(report: DataFrame, key: str, value: str, largest: bool = True) -> DataFrame:
    """The one row with the largest (or smallest) ``value``; ties go to the key
    first in code-point order.  No row for an empty report.

    A top-1 is a bounded ``TakeOrderedAndProject``: each task keeps one row.
    """
    order = F.col(value).desc() if largest else F.col(value).asc()
    return report.orderBy(order, F.col(key).asc()).limit(1)
