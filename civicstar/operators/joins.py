"""Equi-joins with column suffixes, null-safe keys and hot-key salting.

A many-to-many join on a key that holds a large share of one side (one market
premises can hold a tenth of all licences; null-safe matching also turns every
NULL key into one group) would put that whole group in one task.  So the rows
of each key are counted on the large side, combined map-side, and a key with
more than ``rows_per_split`` of them is spread over as many salt values as it
takes (by a hash of the row, so a retried task assigns the same salts).  The
other side's rows of that key are repeated once per salt.  Other keys use salt
0.  At most one key per ``rows_per_split`` rows can be hot, so these keys are
broadcast, and neither side is shuffled to look for them.  The plan is the same
for every size of input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_SPLITS = "__splits"

# Rows of one key that a task should handle at most.
ROWS_PER_SPLIT = 1_000_000


def _key_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
               null_safe: bool) -> Column:
    terms = [
        left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
        for lk, rk in pairs
    ]
    return reduce(lambda a, b: a & b, terms)


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and the number of salts each gets."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    splits = F.ceil(F.col("__n") / F.lit(rows_per_split)).cast("int")
    return counts.where(F.col("__n") > rows_per_split).select(*keys, splits.alias(_SPLITS))


def _tag(df: DataFrame, hot: DataFrame, keys: Sequence[str], replicate: bool) -> DataFrame:
    renamed = hot.select(*[F.col(k).alias(f"__hot_{k}") for k in keys], _SPLITS)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"__hot_{k}"]) for k in keys])
    tagged = df.join(F.broadcast(renamed), cond, "left").drop(*[f"__hot_{k}" for k in keys])
    splits = F.col(_SPLITS)
    zero = F.lit(0).cast("long")
    if replicate:
        salt = F.explode(
            F.when(splits.isNotNull(), F.sequence(zero, (splits - F.lit(1)).cast("long")))
            .otherwise(F.array(zero))
        )
    else:
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        salt = F.when(splits.isNotNull(), F.pmod(row_hash, splits.cast("long"))).otherwise(zero)
    return tagged.withColumn(_SALT, salt).drop(_SPLITS)


def suffixed(left: DataFrame, right: DataFrame, on: Sequence[str],
             suffixes: tuple[str, str] = ("_x", "_y")) -> tuple[DataFrame, DataFrame]:
    """Both frames with ``suffixes`` on the names they share, except the keys ``on``."""
    common = (set(left.columns) & set(right.columns)) - set(on)

    def renamed(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c + suffix if c in common else c) for c in df.columns])

    return renamed(left, suffixes[0]), renamed(right, suffixes[1])


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = True,
                       salt_right: bool = False, counted: DataFrame | None = None,
                       rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Join on ``on``; other names present on both sides get ``suffixes``.

    Output columns: the left columns in order (keys once), then the right
    non-key columns.  ``null_safe`` makes NULL keys match each other.  With
    ``salt_right`` (inner joins only) the hot keys of the right side are
    salted as described in the module docstring.  Keys are counted on
    ``counted``, if given: a cheaper frame with at least the rows of ``right``.
    """
    keys = list(on)
    rkeys = {k: f"__r_{k}" for k in keys}
    lsel, rsel = suffixed(left, right, keys, suffixes)
    left_names, right_names = lsel.columns, [c for c in rsel.columns if c not in keys]
    rsel = rsel.withColumnsRenamed(rkeys)
    pairs = [(k, rkeys[k]) for k in keys]

    if salt_right:
        if how != "inner":
            raise ValueError("hot-key salting is only defined for inner joins")
        hot = hot_keys(right if counted is None else counted, keys, rows_per_split)
        lsel = _tag(lsel, hot, keys, replicate=True)
        hot_r = hot.select(*[F.col(k).alias(rkeys[k]) for k in keys], _SPLITS)
        rsel = _tag(rsel, hot_r, [rkeys[k] for k in keys], replicate=False)
        cond = _key_match(lsel, rsel, pairs, null_safe) & (lsel[_SALT] == rsel[_SALT])
    else:
        cond = _key_match(lsel, rsel, pairs, null_safe)

    joined = lsel.join(rsel, cond, how)
    right_kept = how in ("right", "right_outer", "full", "full_outer", "outer")

    def left_col(c: str) -> Column:
        if c in keys and right_kept:
            return F.coalesce(F.col(c), F.col(rkeys[c])).alias(c)
        return F.col(c)

    return joined.select(*[left_col(c) for c in left_names], *right_names)


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = True,
              right_on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``.

    The right side is reduced to its distinct keys first (combined map-side),
    so a hot key on that side costs one row.
    """
    rk = list(right_on) if right_on is not None else list(on)
    keys = right.select(*[F.col(r).alias(f"__a_{i}") for i, r in enumerate(rk)]).distinct()
    cond = reduce(
        lambda a, b: a & b,
        [
            left[lk].eqNullSafe(keys[f"__a_{i}"]) if null_safe else left[lk] == keys[f"__a_{i}"]
            for i, lk in enumerate(on)
        ],
    )
    return left.join(keys, cond, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = True,
              right_on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches some row of ``right``."""
    rk = list(right_on) if right_on is not None else list(on)
    keys = right.select(*[F.col(r).alias(f"__s_{i}") for i, r in enumerate(rk)]).distinct()
    cond = reduce(
        lambda a, b: a & b,
        [
            left[lk].eqNullSafe(keys[f"__s_{i}"]) if null_safe else left[lk] == keys[f"__s_{i}"]
            for i, lk in enumerate(on)
        ],
    )
    return left.join(keys, cond, "left_semi")
