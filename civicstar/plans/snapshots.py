"""Snapshot consolidation: stack every delivered file of a source family and
keep distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.nulls import nullify_tokens
from civicstar.operators.sets import consolidate
from civicstar.plans.common import typed_select_sql
from civicstar.sources import schemas
from civicstar.sources.readers import read_extract, starts_with

# Distinct rows of each source family's files, values as delivered except null
# tokens (none for the catalogue), for DuckDB over the raw tables.
LICENCE_SNAPSHOT_CONSOLIDATION_SQL = (
    f"SELECT DISTINCT {typed_select_sql(schemas.LICENCIAS, postal_code=False, source=False)} "
    "FROM licencias WHERE starts_with(source_file, 'Licencias_Locales')"
)
PREMISES_SNAPSHOT_CONSOLIDATION_SQL = (
    f"SELECT DISTINCT {typed_select_sql(schemas.LOCALES, postal_code=False, source=False)} "
    "FROM locales WHERE starts_with(source_file, 'Locales')"
)
TERRACE_SNAPSHOT_CONSOLIDATION_SQL = (
    f"SELECT DISTINCT {typed_select_sql(schemas.TERRAZAS, postal_code=False, source=False)} "
    "FROM terrazas WHERE starts_with(source_file, 'Terrazas')"
)


def family_lines(df: DataFrame, prefix: str) -> DataFrame:
    """Lines of every delivered file whose name starts with ``prefix``
    (case-sensitive); no matching file is an error (a one-row probe)."""
    lines = df.where(starts_with(F.col("source_file"), prefix))
    if lines.isEmpty():
        raise ValueError(f"no delivered file starts with {prefix!r}")
    return lines


def consolidate_family(df: DataFrame, prefix: str) -> DataFrame:
    """Distinct rows of the family's files over all columns but the provenance
    ones.  The files of one table share its layout, so one filtered scan and
    one distinct stack them; files read with different layouts go through
    :func:`civicstar.operators.sets.consolidate`, which aligns them by name."""
    return consolidate([family_lines(df, prefix)])


def licence_snapshot_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of every 'Licencias_Locales' file (null tokens as NULL)."""
    return consolidate_family(nullify_tokens(read_extract(spark, source_dir, "licencias")), "Licencias_Locales")


def premises_snapshot_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of every 'Locales' census file (null tokens as NULL)."""
    return consolidate_family(nullify_tokens(read_extract(spark, source_dir, "locales")), "Locales")


def terrace_snapshot_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of every 'Terrazas' file (null tokens as NULL)."""
    return consolidate_family(nullify_tokens(read_extract(spark, source_dir, "terrazas")), "Terrazas")


def catalogue_snapshot_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows of every 'books' catalogue file, values as delivered."""
    return consolidate_family(read_extract(spark, source_dir, "books"), "books")
