"""Gap-free sequential numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering, sorted inside each
partition, and frozen (written as Parquet with their positions) so the sampled
range bounds and the row positions cannot change on recomputation.  Each
partition's row count is a tiny aggregate (one row per partition); its running
sum gives the partition's offset, joined back to the rows.  The result equals a global ``row_number``
and does not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.session import freeze

_POS = "__pos"
_PART = "__part"


def _number_frozen(frozen: DataFrame, columns: list[str], id_col: str,
                   start: int | Column, group: str | None) -> DataFrame:
    """Turn frozen per-partition positions into global 1-based numbers."""
    part = F.shiftright(F.col(_POS), 33)
    stats = frozen.groupBy(part.alias(_PART)).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__p0")
    )
    # One row per partition: a single-task window here is bounded by the
    # partition count, not by the data.
    offsets = stats.select(
        _PART,
        "__p0",
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias("__off"),
    )
    # One row of three numbers per partition: always small enough to broadcast,
    # so the rows are not shuffled again.
    numbered = frozen.join(F.broadcast(offsets), part == F.col(_PART))
    rank = F.col("__off") + (F.col(_POS) - F.col("__p0")) + F.lit(1)
    if group is not None:
        first = numbered.groupBy(group).agg(F.min(rank).alias("__first"))
        numbered = numbered.join(first, numbered[group].eqNullSafe(first[group])).drop(first[group])
        rank = rank - F.col("__first") + F.lit(1)
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.withColumn(id_col, (rank + start_col - F.lit(1)).cast("bigint"))
    return out.select(*[c for c in columns if c != id_col], id_col)


def sequential_ids(df: DataFrame, order: Sequence[str | Column], id_col: str,
                   start: int | Column = 1, group: str | None = None) -> DataFrame:
    """Add ``id_col`` = 1-based rank of each row by ``order`` (plus ``start - 1``).

    With ``group``, ranks restart at ``start`` in each group (the ordering
    should then begin with the group column for balanced ranges).  Ties in
    ``order`` get distinct, arbitrary but frozen numbers; give a unique
    ordering for reproducible ids.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    return _number_frozen(freeze(ranged), df.columns, id_col, start, group)


def dense_ids(df: DataFrame, id_col: str, start: int | Column = 1) -> DataFrame:
    """Add distinct, gap-free ids ``start, start + 1, ...`` in the rows' current
    partition order, without another shuffle.

    For surrogate keys, whose values only need to be distinct: the rows are
    numbered where they are (for example right after the ``distinct`` that
    produced them) and frozen, so the ids cannot change on recomputation.
    """
    positioned = df.withColumn(_POS, F.monotonically_increasing_id())
    return _number_frozen(freeze(positioned), df.columns, id_col, start, None)
