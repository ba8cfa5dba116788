"""Dimension members, surrogate keys, key lookups and integrity checks.

Members are compared null-safely on every natural column.  A stored dimension
may hold a member twice (earlier repeated loads); lookups then use its lowest
id.  New members get ids above every stored id, numbered in natural-key order
(see :mod:`civicstar.operators.numbering`), so stored ids never move.
Dimensions grow with the data, so none of these joins is forced to broadcast;
AQE switches to a broadcast only when the runtime size is under its threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.operators.joins import anti_join
from civicstar.operators.numbering import dense_ids, sequential_ids


def members(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Distinct members: ``columns`` maps each dimension column to its source column."""
    return rows.select(*[F.col(src).alias(dst) for dst, src in columns.items()]).distinct()


def new_members(candidates: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidates equal (null-safely, on ``keys``) to no stored member."""
    return anti_join(candidates, stored, keys)


def assign_ids(new: DataFrame, stored: DataFrame, keys: Sequence[str], id_col: str,
               key_order: bool = True) -> DataFrame:
    """Give ``new`` members ids ``max(stored id) + 1, + 2, ...``.

    With ``key_order`` the ids follow the natural-key order (a range shuffle);
    without it the members are numbered where they stand, which is cheaper
    and enough for surrogate keys.
    """
    start = stored.agg(F.coalesce(F.max(id_col), F.lit(0)) + F.lit(1)).scalar()
    if key_order:
        numbered = sequential_ids(new, list(keys), id_col, start=start)
    else:
        numbered = dense_ids(new, id_col, start=start)
    return numbered.select(id_col, *keys)


def lowest_ids(dim: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """One row per member with its lowest id."""
    return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def resolve(rows: DataFrame, dim: DataFrame, key_map: Mapping[str, str], id_col: str,
            null_safe: bool = True) -> DataFrame:
    """Add ``id_col`` to ``rows``: the lowest id of the member whose columns
    (``key_map``: row column -> dimension column) equal the row's, else NULL."""
    dim_keys = list(key_map.values())
    ids = lowest_ids(dim, dim_keys, id_col).select(
        *[F.col(k).alias(f"__d_{i}") for i, k in enumerate(dim_keys)], F.col(id_col).alias(f"__id_{id_col}")
    )
    cond = reduce(
        lambda a, b: a & b,
        [
            rows[rc].eqNullSafe(ids[f"__d_{i}"]) if null_safe else rows[rc] == ids[f"__d_{i}"]
            for i, rc in enumerate(key_map)
        ],
    )
    joined = rows.join(ids, cond, "left")
    return joined.select(*[rows[c] for c in rows.columns], F.col(f"__id_{id_col}").alias(id_col))


def missing_members(rows: DataFrame, dim: DataFrame, key_map: Mapping[str, str],
                    null_safe: bool = True) -> DataFrame:
    """Rows whose member (``key_map``: row column -> dimension column) is not in ``dim``."""
    return anti_join(rows, dim, list(key_map), null_safe=null_safe, right_on=list(key_map.values()))
