"""Null profiles and the sparse-column rule.

A column is kept when its non-null count is at least half the line count
(exactly half is kept; a table without lines keeps every column).  Provenance
columns are never profiled or dropped.  All counts come from one aggregate pass
with map-side partial aggregation; only the keep/drop decision (one row of
counts) reaches the driver, because it decides the output schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from civicstar.functions.nulls import SOURCE_COLUMNS, null_if_token_named

LINES = "__lines"


def _present(name: str, data_type, tokens: bool) -> Column:
    c = F.col(name)
    if tokens and isinstance(data_type, StringType):
        return null_if_token_named(name)
    if isinstance(data_type, (DoubleType, FloatType)):
        # NaN counts as missing, as it does for dataframe libraries.
        return F.nanvl(c, F.lit(None).cast(data_type))
    return c


def profiled_columns(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def non_null_counts(df: DataFrame, by: Sequence[str] = (), exclude: Iterable[str] = SOURCE_COLUMNS,
                    tokens: bool = False) -> DataFrame:
    """One row (per ``by`` group) with the line count and each column's
    non-null count.  With ``tokens``, null tokens in text columns count as null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = profiled_columns(df, list(exclude) + list(by))
    aggs = [F.count(F.lit(1)).alias(LINES)] + [
        F.count(_present(c, types[c], tokens)).alias(c) for c in cols
    ]
    return df.groupBy(*by).agg(*aggs)


def kept_rule(non_null: Column, lines: Column) -> Column:
    """The sparse-column rule: keep when non_null >= lines / 2."""
    return non_null * 2 >= lines


def null_profile(df: DataFrame, by: Sequence[str] = ("source_file",),
                 exclude: Iterable[str] = SOURCE_COLUMNS, tokens: bool = False) -> DataFrame:
    """Rows of (``by``..., column, non_null, lines, kept), one per group and column."""
    counts = non_null_counts(df, by, exclude, tokens)
    cols = profiled_columns(df, list(exclude) + list(by))
    long = counts.unpivot(
        [*by, LINES], cols, variableColumnName="column", valueColumnName="non_null"
    )
    return long.select(
        *by,
        "column",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col(LINES).alias("lines"),
        kept_rule(F.col("non_null"), F.col(LINES)).alias("kept"),
    )


def pruning_audit(df: DataFrame, datasets: Sequence[str], by: str = "source_file",
                  exclude: Iterable[str] = SOURCE_COLUMNS, tokens: bool = False) -> DataFrame:
    """Per listed dataset: lines, columns the sparse rule drops, and the cells
    that discards (columns dropped x lines).  A dataset without lines drops none."""
    counts = non_null_counts(df.where(F.col(by).isin(*datasets)), [by], exclude, tokens)
    cols = profiled_columns(df, list(exclude) + [by])
    dropped = sum(
        (F.when(~kept_rule(F.col(c), F.col(LINES)), F.lit(1)).otherwise(F.lit(0)) for c in cols),
        F.lit(0),
    )
    per_file = counts.select(
        F.col(by).alias("dataset"), F.col(LINES).alias("lines"), dropped.cast("bigint").alias("dropped")
    )
    names = _names(df.sparkSession, datasets, "dataset")
    joined = names.join(per_file, "dataset", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    cols_dropped = F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint")
    return joined.select(
        "dataset",
        lines.alias("lines"),
        cols_dropped.alias("columns_dropped"),
        (cols_dropped * lines).alias("cells_dropped"),
    )


def _names(spark: SparkSession, values: Sequence[str], name: str) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], StructType([StructField(name, StringType())]))


def sparse_columns(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS,
                   tokens: bool = False) -> list[str]:
    """Columns the sparse rule drops (one eager, one-row aggregate)."""
    row = non_null_counts(df, (), exclude, tokens).first()
    lines = row[LINES]
    return [c for c in profiled_columns(df, exclude) if not row[c] * 2 >= lines]


def prune_with_audit(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS,
                     tokens: bool = False) -> tuple[DataFrame, int, list[str]]:
    """Drop the sparse columns and also return the line count and the dropped
    names, from the same single aggregate."""
    row = non_null_counts(df, (), exclude, tokens).first()
    lines = row[LINES]
    dropped = [c for c in profiled_columns(df, exclude) if not row[c] * 2 >= lines]
    pruned = df.select(*[c for c in df.columns if c not in set(dropped)]) if dropped else df
    return pruned, lines, dropped


def drop_sparse_columns(df: DataFrame, exclude: Iterable[str] = SOURCE_COLUMNS,
                        tokens: bool = False) -> DataFrame:
    """Drop every column less than half filled; rows and other columns unchanged."""
    dropped = set(sparse_columns(df, exclude, tokens))
    return df.select(*[c for c in df.columns if c not in dropped]) if dropped else df
