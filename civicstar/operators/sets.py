"""Stacking by column name and snapshot consolidation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicstar.functions.nulls import SOURCE_COLUMNS


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is NULL there.

    A column whose type differs between frames is stacked as text, since a
    positional or strict-typed union would misalign or fail.
    """
    if not frames:
        raise ValueError("nothing to stack")
    types: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicted = {name for name, ts in types.items() if len(ts) > 1}

    def align(df: DataFrame) -> DataFrame:
        return df.select(*[
            F.col(c).cast(StringType()).alias(c) if c in conflicted else F.col(c) for c in df.columns
        ])

    aligned = [align(df) for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def consolidate(frames: Sequence[DataFrame], exclude: Iterable[str] = SOURCE_COLUMNS) -> DataFrame:
    """Stack snapshot frames and keep distinct rows over every column except
    ``exclude`` (provenance), which is not returned.  NULL equals NULL; lists
    and structs compare by value."""
    stacked = union_by_name(frames)
    skip = set(exclude)
    return stacked.select(*[c for c in stacked.columns if c not in skip]).distinct()
