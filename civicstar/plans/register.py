"""One row per premises: its census entry, licences and terraces side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.text import clean_text
from civicstar.operators.dedup import keep_first
from civicstar.plans.common import CLEAN_SQL, KEEP_FIRST_LICENCES_SQL, LICENCIAS_FILE, LOCALES_FILE, NULL_TOKENS_SQL, TERRAZAS_FILE, raw_lines
from civicstar.plans.licences import licences_deduplicated
from civicstar.plans.terraces import terraces_normalised

PREMISES_REGISTER_SQL = f"""
WITH census AS (
  SELECT id_local, {CLEAN_SQL.format(f"CASE WHEN s NOT IN {NULL_TOKENS_SQL} THEN s END")} AS situacion
  FROM (SELECT id_local, arg_min(struct_pack(s := desc_situacion_local), source_line).s AS s
        FROM locales WHERE source_file = '{LOCALES_FILE}' GROUP BY id_local)
), lic AS (
  SELECT id_local, count(*) AS licences, max(Fecha_Dec_Lic) AS last_licence
  FROM ({KEEP_FIRST_LICENCES_SQL.format(file=LICENCIAS_FILE)}) GROUP BY id_local
), ter AS (
  SELECT id_local, count(*) AS terraces,
         sum(CASE WHEN area NOT IN {NULL_TOKENS_SQL} THEN CAST(replace(area, ',', '.') AS DOUBLE) END) AS superficie_es
  FROM (SELECT id_local, id_terraza, arg_min(struct_pack(a := Superficie_ES), source_line).a AS area
        FROM terrazas WHERE source_file = '{TERRAZAS_FILE}' GROUP BY id_local, id_terraza) GROUP BY id_local
), ids AS (SELECT id_local FROM census UNION SELECT id_local FROM lic UNION SELECT id_local FROM ter)
SELECT id_local, census.id_local IS NOT NULL AS in_census, situacion, coalesce(licences, 0) AS licences,
       last_licence, coalesce(terraces, 0) AS terraces, coalesce(superficie_es, 0.0) AS superficie_es
FROM ids LEFT JOIN census USING (id_local) LEFT JOIN lic USING (id_local) LEFT JOIN ter USING (id_local)
WHERE id_local IS NOT NULL
"""


def register(census: DataFrame, licences: DataFrame, terraces: DataFrame) -> DataFrame:
    """One row per premises that any of the three inputs names.

    Each input is reduced to one row per premises before they are joined, so
    the area doesn't grow with the licences, and a premises with very many
    licences costs one row.  A terrace counts once per premises, by its first line.
    """
    known = F.col("id_local").isNotNull()
    places = keep_first(census.where(known).select("id_local", "desc_situacion_local", "source_line"), ["id_local"]).select(
        "id_local", F.lit(True).alias("in_census"), clean_text(F.col("desc_situacion_local")).alias("situacion")
    )
    # An empty or mostly empty column of dates is pruned from the licences.
    date = F.max("Fecha_Dec_Lic") if "Fecha_Dec_Lic" in licences.columns else F.lit(None).cast("date")
    held = licences.where(known).groupBy("id_local").agg(F.count("*").alias("licences"), date.alias("last_licence"))
    once = keep_first(terraces.where(known).select("id_local", "id_terraza", "Superficie_ES", "source_line"), ["id_local", "id_terraza"])
    outside = once.groupBy("id_local").agg(F.count("id_terraza").alias("terraces"), F.sum("Superficie_ES").alias("superficie_es"))
    joined = places.join(held, "id_local", "full").join(outside, "id_local", "full")
    return joined.select(
        "id_local",
        F.coalesce("in_census", F.lit(False)).alias("in_census"),
        "situacion",
        F.coalesce("licences", F.lit(0)).cast("bigint").alias("licences"),
        "last_licence",
        F.coalesce("terraces", F.lit(0)).cast("bigint").alias("terraces"),
        F.coalesce("superficie_es", F.lit(0.0)).alias("superficie_es"),
    )


def premises_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """The premises of April 2021 with their status, licences and terrace area."""
    return register(
        raw_lines(spark, source_dir, "locales", LOCALES_FILE),
        licences_deduplicated(spark, source_dir, report=False),
        terraces_normalised(spark, source_dir),
    )
