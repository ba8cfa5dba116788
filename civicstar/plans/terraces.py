"""Terrace jobs: typed read, normalisation, area report, seating, log copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.functions.numbers import integer_text, lenient_decimal_comma, strict_decimal_comma
from civicstar.functions.text import clean_text
from civicstar.operators.aggregates import extreme_group, sum_by
from civicstar.operators.quality import drop_sparse_columns
from civicstar.plans.common import (
    CLEAN_SQL,
    TERRAZAS_FILE,
    log_normalised,
    raw_lines,
    tokens_to_null_sql,
    typed_select_sql,
)
from civicstar.sources import schemas
from civicstar.sources.readers import typed_read

COORDINATES = ("coordenada_x_local", "coordenada_y_local")

# Total (doubled) terrace area per neighbourhood, written for DuckDB over the
# raw ``terrazas`` table; used by the tests as an independent statement of the
# report.
NEIGHBOURHOOD_AREA_REPORT_SQL = """
SELECT desc_barrio_local,
       coalesce(sum(2 * CAST(replace(Superficie_ES, ',', '.') AS DOUBLE)), 0.0) AS Superficie_TO
FROM (
  SELECT desc_barrio_local,
         CASE WHEN Superficie_ES IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
                                     '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                                     '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL
              ELSE Superficie_ES END AS Superficie_ES
  FROM terrazas
  WHERE source_file = 'Terrazas_202104.csv'
    AND desc_barrio_local NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
                                  '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                                  '-1.#QNAN', '1.#IND', '1.#QNAN')
)
GROUP BY desc_barrio_local
"""

TOP_AREA_NEIGHBOURHOOD_SQL = (
    f"SELECT * FROM ({NEIGHBOURHOOD_AREA_REPORT_SQL}) ORDER BY Superficie_TO DESC, desc_barrio_local LIMIT 1"
)
BOTTOM_AREA_NEIGHBOURHOOD_SQL = (
    f"SELECT * FROM ({NEIGHBOURHOOD_AREA_REPORT_SQL}) ORDER BY Superficie_TO ASC, desc_barrio_local LIMIT 1"
)

_TERRAZAS_TEXT = (
    "desc_distrito_local", "desc_barrio_local", "desc_vial_edificio", "Cod_Postal",
    "coordenada_x_local", "coordenada_y_local", "rotulo", "desc_situacion_local", "DESC_NOMBRE",
    "desc_situacion_terraza", "desc_periodo_terraza", "desc_ubicacion_terraza", "Superficie_ES",
    "Superficie_RA", "hora_ini_LJ_es", "hora_fin_LJ_es", "observaciones",
)

# Distinct terraces and summed tables and chairs per cleaned neighbourhood.
TERRACE_SEATING_BY_NEIGHBOURHOOD_SQL = f"""
WITH lines AS (
  SELECT DISTINCT id_terraza, id_local, id_distrito_local, id_barrio_local, num_edificio,
         mesas_es, sillas_es, mesas_aux_es, {tokens_to_null_sql(_TERRAZAS_TEXT)}
  FROM terrazas WHERE source_file = 'Terrazas_202104.csv'
)
SELECT {CLEAN_SQL.format("desc_barrio_local")} AS barrio,
       count(DISTINCT id_terraza) AS terraces,
       CAST(coalesce(sum(mesas_es), 0) AS BIGINT) AS mesas,
       CAST(coalesce(sum(sillas_es), 0) AS BIGINT) AS sillas
FROM lines WHERE desc_barrio_local IS NOT NULL
GROUP BY 1
"""

# Raw terrace lines with null tokens as NULL and the postal code as a number.
TERRAZAS_TYPED_READ_SQL = f"SELECT {typed_select_sql(schemas.TERRAZAS)} FROM terrazas"


def terrazas_typed_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw terrace lines: null tokens as NULL, postal code as a number."""
    return typed_read(spark, source_dir, "terrazas")


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Both UTM coordinates from decimal-comma text to doubles (lenient)."""
    present = {c: lenient_decimal_comma(F.col(c)) for c in COORDINATES if c in df.columns}
    return df.withColumns(present) if present else df


def postal_code_number(df: DataFrame) -> DataFrame:
    """The postal code as a number when it is only digits (after trimming)."""
    if "Cod_Postal" not in df.columns:
        return df
    return df.withColumn("Cod_Postal", integer_text(F.col("Cod_Postal"), signed=False))


def normalise_terraces(lines: DataFrame, pruned: bool = False) -> DataFrame:
    """Prune sparse columns (unless ``pruned``), type postal code, coordinates
    and area, and derive the total area (twice the declared one) and the area
    per terrace id."""
    pruned = lines if pruned else drop_sparse_columns(lines, SOURCE_COLUMNS)
    if "Superficie_ES" not in pruned.columns:
        raise ValueError("Superficie_ES is missing or too sparse; the total area cannot be derived")
    typed = parse_coordinates(postal_code_number(pruned))
    typed = typed.withColumn("Superficie_ES", strict_decimal_comma(F.col("Superficie_ES"), "Superficie_ES"))
    data_cols = [c for c in typed.columns if c not in SOURCE_COLUMNS]
    total = F.col("Superficie_ES") + F.col("Superficie_ES")
    return typed.select(
        *data_cols,
        total.alias("Superficie_TO"),
        F.try_divide(total, F.col("id_terraza").cast("double")).alias("ratio_superficie_id"),
        *SOURCE_COLUMNS,
    )


def terraces_normalised(spark: SparkSession, source_dir: str) -> DataFrame:
    """The normalised April 2021 terrace table: null tokens as NULL, sparse
    columns dropped, postal code, coordinates and declared area typed (a bad
    area fails the job), total area and area per terrace id derived."""
    return normalise_terraces(raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE))


def area_report(lines: DataFrame) -> DataFrame:
    """Doubled declared area summed per exact neighbourhood text."""
    area = strict_decimal_comma(F.col("Superficie_ES"), "Superficie_ES")
    return sum_by(lines, "desc_barrio_local", area + area, "Superficie_TO")


def neighbourhood_area_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total (doubled) terrace area per neighbourhood of the April 2021 terraces."""
    lines = raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE).select("desc_barrio_local", "Superficie_ES")
    return area_report(lines)


def top_area_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """The neighbourhood with the largest total area (ties: first name)."""
    return extreme_group(neighbourhood_area_report(spark, source_dir), "desc_barrio_local", "Superficie_TO", True)


def bottom_area_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """The neighbourhood with the smallest total area (ties: first name)."""
    return extreme_group(neighbourhood_area_report(spark, source_dir), "desc_barrio_local", "Superficie_TO", False)


def seating_by_neighbourhood(lines: DataFrame) -> DataFrame:
    """Distinct terraces and summed tables and chairs per cleaned neighbourhood,
    counting lines repeated in every non-provenance column once."""
    data_cols = [c for c in lines.columns if c not in SOURCE_COLUMNS]
    unique = lines.select(*data_cols).distinct()
    return (
        unique.where(F.col("desc_barrio_local").isNotNull())
        .groupBy(clean_text(F.col("desc_barrio_local")).alias("barrio"))
        .agg(
            F.count_distinct("id_terraza").alias("terraces"),
            F.coalesce(F.sum("mesas_es"), F.lit(0)).cast("bigint").alias("mesas"),
            F.coalesce(F.sum("sillas_es"), F.lit(0)).cast("bigint").alias("sillas"),
        )
    )


def terrace_seating_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terraces, tables and chairs per neighbourhood of the April 2021 terraces."""
    return seating_by_neighbourhood(raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE))


def terrace_log_normalised_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-scaled copy of the April 2021 terrace file (area stays text)."""
    lines = drop_sparse_columns(raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE), SOURCE_COLUMNS)
    return log_normalised(parse_coordinates(postal_code_number(lines)))
