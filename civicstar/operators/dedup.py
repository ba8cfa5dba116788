"""Keyed deduplication that keeps each key's first line.

"First" is explicit: the lowest value of an ordering (by default the line's
``source_line``), never the order rows happen to arrive in.  The choice is
``row_number() == 1`` over a window partitioned by the key; Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so a key holding a
third of all lines leaves each map task as one row.  Keys compare exactly,
with NULL equal to NULL (window partitioning semantics).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("source_line",)) -> DataFrame:
    """One row per distinct ``keys``: the row with the lowest ``order``.

    Columns and their order are those of ``df``.  The ordering must be unique
    within a key for a reproducible choice (``source_file``, ``source_line``
    is).
    """
    by_key = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    ranked = df.withColumn(_RANK, F.row_number().over(by_key))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)


def duplicate_audit(df: DataFrame, keys: Sequence[str], by: str = "source_file") -> DataFrame:
    """Per ``by`` group: lines, distinct keys (NULL equal to NULL) and the lines
    keep-first deduplication removes."""
    per_key = df.groupBy(by, *keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.groupBy(by).agg(
        F.sum("__n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("kept"),
    ).withColumn("removed", F.col("lines") - F.col("kept"))
