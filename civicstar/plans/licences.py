"""Licence jobs: typed read, keep-first deduplication and its audit, status
counts, late deliveries, key lookups, CSV export and the current-licence table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.dates import date_parts, parse_day_first_date
from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.functions.text import clean_text
from civicstar.operators.dedup import duplicate_audit, keep_first
from civicstar.operators.dimensions import assign_ids, lowest_ids, new_members
from civicstar.operators.joins import anti_join
from civicstar.operators.quality import drop_sparse_columns, prune_with_audit
from civicstar.plans.common import (
    CLEAN_SQL,
    KEEP_FIRST_LICENCES_SQL,
    LICENCE_KEY,
    LICENCIAS_2021_CUTOFF,
    LICENCIAS_2022_FILE,
    LICENCIAS_FILE,
    NULL_TOKENS_SQL,
    log_normalised,
    raw_lines,
    without_source,
)
from civicstar.plans.common import typed_select_sql
from civicstar.plans.terraces import parse_coordinates
from civicstar.sources import schemas
from civicstar.session import work_path
from civicstar.sources.delimited import export_and_read_back
from civicstar.sources.readers import read_extract, typed_read

log = logging.getLogger(__name__)

LICENCE_MEMBER = ("ref_licencia", "desc_tipo_licencia", "desc_tipo_situacion_licencia")

# Lines, distinct keys and removed duplicates per licence file, for DuckDB
# over the raw ``licencias`` table (null tokens in the key are NULL).
LICENCE_DUPLICATE_AUDIT_SQL = """
WITH t AS (
  SELECT source_file, id_local,
         CASE WHEN ref_licencia IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
              '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND',
              '1.#QNAN') THEN NULL ELSE ref_licencia END AS ref_licencia,
         CASE WHEN rotulo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
              '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND',
              '1.#QNAN') THEN NULL ELSE rotulo END AS rotulo
  FROM licencias
)
SELECT source_file, count(*) AS lines,
       count(DISTINCT (id_local, ref_licencia, rotulo)) AS kept,
       count(*) - count(DISTINCT (id_local, ref_licencia, rotulo)) AS removed
FROM t GROUP BY source_file
"""

_KEPT_2021_SQL = KEEP_FIRST_LICENCES_SQL.format(file="Licencias_Locales_202104.csv")

# Kept April 2021 licences per cleaned district and status.
LICENCE_STATUS_BY_DISTRICT_SQL = f"""
SELECT {CLEAN_SQL.format("desc_distrito_local")} AS district,
       {CLEAN_SQL.format("desc_tipo_situacion_licencia")} AS status,
       count(*) AS licences
FROM ({_KEPT_2021_SQL}) GROUP BY 1, 2
"""

# Keys first delivered in the April 2022 file, declared by 2021-04-30.
LATE_LICENCES_REPORT_SQL = f"""
WITH later AS ({KEEP_FIRST_LICENCES_SQL.format(file="Licencias_Locales_202204.csv")}),
earlier AS ({KEEP_FIRST_LICENCES_SQL.format(file="Licencias_Locales_202104.csv")})
SELECT id_local, ref_licencia, rotulo, Fecha_Dec_Lic FROM later l
WHERE NOT EXISTS (
  SELECT 1 FROM earlier e
  WHERE e.id_local IS NOT DISTINCT FROM l.id_local
    AND e.ref_licencia IS NOT DISTINCT FROM l.ref_licencia
    AND e.rotulo IS NOT DISTINCT FROM l.rotulo)
  AND Fecha_Dec_Lic <= DATE '2021-04-30'
"""

# Each kept declaration date with its lowest stored date id.
DATE_KEY_LOOKUP_SQL = f"""
SELECT d.fecha, min(s.id_fecha) AS id_fecha
FROM (SELECT DISTINCT Fecha_Dec_Lic AS fecha FROM ({_KEPT_2021_SQL}) WHERE Fecha_Dec_Lic IS NOT NULL) d
LEFT JOIN stored_dim_fecha s ON s.fecha = d.fecha
GROUP BY d.fecha
"""

# Each cleaned April 2021 licence triple with its lowest stored id.
LICENCE_KEY_LOOKUP_SQL = f"""
WITH t AS (
  SELECT DISTINCT
    {CLEAN_SQL.format(f"CASE WHEN ref_licencia IN {NULL_TOKENS_SQL} THEN NULL ELSE ref_licencia END")} AS ref_licencia,
    {CLEAN_SQL.format(f"CASE WHEN desc_tipo_licencia IN {NULL_TOKENS_SQL} THEN NULL ELSE desc_tipo_licencia END")}
      AS desc_tipo_licencia,
    {CLEAN_SQL.format(f"CASE WHEN desc_tipo_situacion_licencia IN {NULL_TOKENS_SQL} THEN NULL ELSE desc_tipo_situacion_licencia END")}
      AS desc_tipo_situacion_licencia
  FROM licencias WHERE source_file = 'Licencias_Locales_202104.csv'
)
SELECT t.ref_licencia, t.desc_tipo_licencia, t.desc_tipo_situacion_licencia, min(s.id_licencia) AS id_licencia
FROM t LEFT JOIN stored_dim_licencia s
  ON s.ref_licencia = t.ref_licencia AND s.desc_tipo_licencia = t.desc_tipo_licencia
 AND s.desc_tipo_situacion_licencia = t.desc_tipo_situacion_licencia
GROUP BY 1, 2, 3
"""

# The stored date dimension plus the unseen April 2021 dates, numbered after
# the stored maximum in date order.
SURROGATE_KEY_EXTENSION_SQL = f"""
WITH d AS (
  SELECT DISTINCT strptime(Fecha_Dec_Lic, '%d/%m/%Y')::DATE AS fecha FROM licencias
  WHERE source_file = 'Licencias_Locales_202104.csv' AND Fecha_Dec_Lic NOT IN {NULL_TOKENS_SQL}
), fresh AS (
  SELECT fecha FROM d WHERE NOT EXISTS (SELECT 1 FROM stored_dim_fecha s WHERE s.fecha = d.fecha)
)
SELECT id_fecha, dia, mes, anio, fecha FROM stored_dim_fecha
UNION ALL
SELECT (SELECT coalesce(max(id_fecha), 0) FROM stored_dim_fecha) + row_number() OVER (ORDER BY fecha),
       CAST(day(fecha) AS INT), CAST(month(fecha) AS INT), CAST(year(fecha) AS INT), fecha
FROM fresh
"""

# Licence keys in both licence files whose cleaned status differs, each file
# represented by the key's first line.
LICENCE_STATUS_CHANGES_SQL = f"""
WITH a AS ({KEEP_FIRST_LICENCES_SQL.format(file="Licencias_Locales_202104.csv")}),
b AS ({KEEP_FIRST_LICENCES_SQL.format(file="Licencias_Locales_202204.csv")})
SELECT a.id_local, a.ref_licencia, a.rotulo,
       {CLEAN_SQL.format("a.desc_tipo_situacion_licencia")} AS status_2021,
       {CLEAN_SQL.format("b.desc_tipo_situacion_licencia")} AS status_2022
FROM a JOIN b
  ON a.id_local IS NOT DISTINCT FROM b.id_local AND a.ref_licencia IS NOT DISTINCT FROM b.ref_licencia
 AND a.rotulo IS NOT DISTINCT FROM b.rotulo
WHERE {CLEAN_SQL.format("a.desc_tipo_situacion_licencia")} <> {CLEAN_SQL.format("b.desc_tipo_situacion_licencia")}
"""

# Raw licence lines with null tokens as NULL.
LICENCIAS_TYPED_READ_SQL = f"SELECT {typed_select_sql(schemas.LICENCIAS)} FROM licencias"


def licencias_typed_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw licence lines with null tokens as NULL; all other values as delivered."""
    return typed_read(spark, source_dir, "licencias")


def type_licences(lines: DataFrame) -> DataFrame:
    """Coordinates as doubles (lenient) and the declaration date as a date (strict)."""
    typed = parse_coordinates(lines)
    if "Fecha_Dec_Lic" in typed.columns:
        typed = typed.withColumn("Fecha_Dec_Lic", parse_day_first_date(F.col("Fecha_Dec_Lic"), "Fecha_Dec_Lic"))
    return typed


def deduplicate_licences(typed: DataFrame) -> DataFrame:
    """Keep each (premises, reference, sign)'s first line, exact and null-safe."""
    missing = [k for k in LICENCE_KEY if k not in typed.columns]
    if missing:
        raise ValueError(f"licence key columns missing or too sparse: {missing}")
    return keep_first(typed, LICENCE_KEY, ("source_file", "source_line"))


def kept_licences(spark: SparkSession, source_dir: str,
                  file_name: str = LICENCIAS_FILE) -> tuple[DataFrame, int]:
    """One delivered licence file typed, pruned and deduplicated keep-first,
    with the file's line count (from the same profiling aggregate)."""
    lines = raw_lines(spark, source_dir, "licencias", file_name)
    pruned, n_lines, _ = prune_with_audit(lines, SOURCE_COLUMNS)
    return deduplicate_licences(type_licences(pruned)), n_lines


def licences_deduplicated(spark: SparkSession, source_dir: str, report: bool = True) -> DataFrame:
    """The April 2021 licence file typed, pruned and deduplicated: null tokens
    as NULL, sparse columns dropped, coordinates and declaration dates typed (a
    bad date fails the job), then each (premises, reference, sign) kept once
    from its first line.

    With ``report`` the number of removed lines is logged (one small aggregate
    over the key columns).
    """
    if report:
        lines = raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE).select("source_file", *LICENCE_KEY)
        audit = duplicate_audit(lines, LICENCE_KEY).first()
        if audit is not None:
            log.warning("licence duplicates removed from %s: %d of %d lines",
                     LICENCIAS_FILE, audit["removed"], audit["lines"])
    return kept_licences(spark, source_dir)[0]


def licence_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per licence file: lines, distinct licence keys, duplicate lines removed."""
    lines = raw_lines(spark, source_dir, "licencias").select("source_file", *LICENCE_KEY)
    return duplicate_audit(lines, LICENCE_KEY)


def status_by_district(licences: DataFrame) -> DataFrame:
    return licences.groupBy(
        clean_text(F.col("desc_distrito_local")).alias("district"),
        clean_text(F.col("desc_tipo_situacion_licencia")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("licences"))


def licence_status_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept April 2021 licences per cleaned district and licence status."""
    return status_by_district(licences_deduplicated(spark, source_dir, report=False))


def late_licences(earlier: DataFrame, later: DataFrame, cutoff: str) -> DataFrame:
    """Keys first delivered in ``later`` whose first line there declares a date
    on or before ``cutoff``."""
    fresh = anti_join(later, earlier, LICENCE_KEY)
    first = keep_first(fresh.select(*LICENCE_KEY, "Fecha_Dec_Lic", "source_line"), LICENCE_KEY)
    dated = first.select(*LICENCE_KEY, parse_day_first_date(F.col("Fecha_Dec_Lic"), "Fecha_Dec_Lic").alias("Fecha_Dec_Lic"))
    return dated.where(F.col("Fecha_Dec_Lic") <= F.lit(cutoff).cast("date"))


def late_licences_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences new in the April 2022 file though declared by the April 2021 cut-off."""
    earlier = raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE).select(*LICENCE_KEY)
    later = raw_lines(spark, source_dir, "licencias", LICENCIAS_2022_FILE)
    return late_licences(earlier, later, LICENCIAS_2021_CUTOFF)


def status_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Licence keys present in both files whose cleaned status differs, each
    file represented by the key's first line (keys null-safe)."""
    def first_status(df: DataFrame, name: str) -> DataFrame:
        first = keep_first(df.select(*LICENCE_KEY, "desc_tipo_situacion_licencia", "source_line"), LICENCE_KEY)
        return first.select(*LICENCE_KEY, clean_text(F.col("desc_tipo_situacion_licencia")).alias(name))

    a = first_status(earlier, "status_2021")
    b = first_status(later, "status_2022")
    cond = [a[k].eqNullSafe(b[k]) for k in LICENCE_KEY]
    both = a.join(b, cond).select(*[a[k] for k in LICENCE_KEY], "status_2021", "status_2022")
    return both.where(F.col("status_2021") != F.col("status_2022"))


def licence_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences whose status changed between the April 2021 and April 2022 files."""
    earlier = raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE)
    later = raw_lines(spark, source_dir, "licencias", LICENCIAS_2022_FILE)
    return status_transitions(earlier, later)


def licence_log_normalised_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-scaled copy of the April 2021 licence file, before deduplication."""
    lines = drop_sparse_columns(raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE), SOURCE_COLUMNS)
    return log_normalised(type_licences(lines))


def licences_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the deduplicated April 2021 licences as delimited text and read it back."""
    rows = without_source(licences_deduplicated(spark, source_dir, report=False))
    return export_and_read_back(rows, work_path(spark, "licences-csv"))


def date_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept licence declaration date with its lowest stored date id."""
    dates = (
        licences_deduplicated(spark, source_dir, report=False)
        .select(F.col("Fecha_Dec_Lic").alias("fecha"))
        .where(F.col("fecha").isNotNull())
        .distinct()
    )
    stored = lowest_ids(read_extract(spark, source_dir, "stored_dim_fecha"), ["fecha"], "id_fecha")
    return dates.join(stored, "fecha", "left").select("fecha", "id_fecha")


def cleaned_members(lines: DataFrame) -> DataFrame:
    """Distinct cleaned (reference, type, status) triples of licence lines."""
    return lines.select(*[clean_text(F.col(c)).alias(c) for c in LICENCE_MEMBER]).distinct()


def licence_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned licence triple of the April 2021 file with its lowest stored id."""
    triples = cleaned_members(raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE))
    stored = lowest_ids(read_extract(spark, source_dir, "stored_dim_licencia"), list(LICENCE_MEMBER), "id_licencia")
    cond = [triples[c] == stored[c] for c in LICENCE_MEMBER]
    joined = triples.join(stored, cond, "left")
    return joined.select(*[triples[c] for c in LICENCE_MEMBER], stored["id_licencia"])


def extend_date_dimension(stored: DataFrame, dates: DataFrame) -> DataFrame:
    """Stored date rows unchanged plus one new row per unseen non-null date,
    with ids above every stored id."""
    candidates = dates.select(F.col("fecha")).where(F.col("fecha").isNotNull()).distinct()
    fresh = assign_ids(new_members(candidates, stored, ["fecha"]), stored, ["fecha"], "id_fecha")
    parts = date_parts(F.col("fecha"))
    added = fresh.select("id_fecha", parts["dia"].alias("dia"), parts["mes"].alias("mes"),
                         parts["anio"].alias("anio"), "fecha")
    return stored.select("id_fecha", "dia", "mes", "anio", "fecha").unionByName(added)


def surrogate_key_extension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored date dimension extended with the new April 2021 declaration dates."""
    lines = raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE)
    dates = lines.select(parse_day_first_date(F.col("Fecha_Dec_Lic"), "Fecha_Dec_Lic").alias("fecha"))
    return extend_date_dimension(read_extract(spark, source_dir, "stored_dim_fecha"), dates)
