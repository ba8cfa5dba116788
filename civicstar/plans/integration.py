"""The terrace-licence integration and its fan-out and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicstar.functions.text import clean_text
from civicstar.operators.joins import anti_join, join_with_suffixes, suffixed
from civicstar.plans.common import (
    KEEP_FIRST_LICENCES_SQL,
    LICENCIAS_FILE,
    TERRAZAS_FILE,
    raw_lines,
    without_source,
)
from civicstar.plans.licences import kept_licences, licences_deduplicated
from civicstar.plans.terraces import terraces_normalised

_KEPT_SQL = KEEP_FIRST_LICENCES_SQL.format(file="Licencias_Locales_202104.csv")
_TERRACES_SQL = "SELECT * FROM terrazas WHERE source_file = 'Terrazas_202104.csv'"

# Per premises of the kept licences: licences, terrace lines, joined rows.
LICENCES_PER_PREMISES_SQL = f"""
WITH lic AS (SELECT id_local, count(*) AS n FROM ({_KEPT_SQL}) GROUP BY id_local),
ter AS (SELECT id_local, count(*) AS n FROM ({_TERRACES_SQL}) GROUP BY id_local)
SELECT lic.id_local, lic.n AS licences, coalesce(ter.n, 0) AS terraces,
       lic.n * coalesce(ter.n, 0) AS joined_rows
FROM lic LEFT JOIN ter ON lic.id_local IS NOT DISTINCT FROM ter.id_local
"""

# Terrace lines whose premises has no kept licence.
UNMATCHED_TERRACES_SQL = f"""
SELECT source_line, id_terraza, id_local FROM ({_TERRACES_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM ({_KEPT_SQL}) k WHERE k.id_local IS NOT DISTINCT FROM t.id_local)
"""

# Kept licences whose premises has no terrace line.
UNMATCHED_LICENCES_SQL = f"""
SELECT id_local, ref_licencia, rotulo, source_line FROM ({_KEPT_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM ({_TERRACES_SQL}) t WHERE t.id_local IS NOT DISTINCT FROM k.id_local)
"""


def clean_all_text(df: DataFrame, null_text: str = "nan") -> DataFrame:
    """Clean every text column (NULL becomes ``null_text``); other types unchanged."""
    targets = {
        f.name: clean_text(F.col(f.name), null_text)
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(targets) if targets else df


def cleaned_sides(terraces: DataFrame, licences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both inputs of the integration with clean text, shared names suffixed _x / _y."""
    return suffixed(clean_all_text(without_source(terraces)), clean_all_text(without_source(licences)), ["id_local"])


def integrate(terraces: DataFrame, licences: DataFrame, licence_lines: DataFrame | None = None) -> DataFrame:
    """Every terrace joined to every kept licence of the same premises (NULL
    matching NULL), with clean text, shared names suffixed _x / _y.

    Text is cleaned before the join, once per line instead of once per pair.
    One premises can hold a large share of the licences, so hot premises are
    salted (see :func:`civicstar.operators.joins.join_with_suffixes`).  They
    are counted on ``licence_lines``, the lines as delivered, if given: that
    takes one column and no deduplication.
    """
    left, right = cleaned_sides(terraces, licences)
    return join_with_suffixes(left, right, ["id_local"], salt_right=True, counted=licence_lines)


def licences_terraces_integrated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The integrated terrace-licence table of April 2021: every normalised
    terrace with every kept licence of its premises, all text cleaned."""
    kept, _ = kept_licences(spark, source_dir)
    lines = raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE)
    return integrate(terraces_normalised(spark, source_dir), kept, lines)


def fan_out(licences: DataFrame, terraces: DataFrame) -> DataFrame:
    """Per premises of the kept licences: licences, terrace lines and the rows
    their join produces.  Both sides are counted per key first, so a hot
    premises costs one row per side."""
    lic = licences.groupBy("id_local").agg(F.count(F.lit(1)).alias("licences"))
    ter = terraces.groupBy("id_local").agg(F.count(F.lit(1)).alias("terraces"))
    joined = lic.join(ter, lic["id_local"].eqNullSafe(ter["id_local"]), "left")
    t = F.coalesce(ter["terraces"], F.lit(0)).cast("bigint")
    return joined.select(lic["id_local"], lic["licences"].cast("bigint").alias("licences"),
                         t.alias("terraces"), (lic["licences"] * t).cast("bigint").alias("joined_rows"))


def licences_per_premises(spark: SparkSession, source_dir: str) -> DataFrame:
    """The join's fan-out and skew profile per premises."""
    licences = licences_deduplicated(spark, source_dir, report=False).select("id_local")
    terraces = raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE).select("id_local")
    return fan_out(licences, terraces)


def unmatched_terraces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terrace lines whose premises has no kept licence."""
    terraces = raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE).select("source_line", "id_terraza", "id_local")
    licences = licences_deduplicated(spark, source_dir, report=False).select("id_local")
    return anti_join(terraces, licences, ["id_local"])


def unmatched_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept licences whose premises has no terrace line."""
    licences = licences_deduplicated(spark, source_dir, report=False).select(
        "id_local", "ref_licencia", "rotulo", "source_line"
    )
    terraces = raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE).select("id_local")
    return anti_join(licences, terraces, ["id_local"])
