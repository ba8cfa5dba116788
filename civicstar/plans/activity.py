"""Licences declared over time, from the current licence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.functions.text import clean_text
from civicstar.plans.common import CLEAN_SQL, NULL_TOKENS_SQL
from civicstar.plans.current import current_licences_upsert

LICENCE_ACTIVITY_BY_MONTH_SQL = f"""
WITH lines AS (
  SELECT id_local, CASE WHEN ref_licencia NOT IN {NULL_TOKENS_SQL} THEN ref_licencia END AS ref,
         CASE WHEN rotulo NOT IN {NULL_TOKENS_SQL} THEN rotulo END AS sign, source_file, source_line,
         CASE WHEN desc_distrito_local NOT IN {NULL_TOKENS_SQL} THEN {CLEAN_SQL.format("desc_distrito_local")} END AS distrito,
         CASE WHEN Fecha_Dec_Lic NOT IN {NULL_TOKENS_SQL} THEN strptime(Fecha_Dec_Lic, '%d/%m/%Y') END AS day
  FROM licencias
), latest AS (
  SELECT distrito, CAST(date_trunc('month', day) AS DATE) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY id_local, ref, sign
                                     ORDER BY regexp_extract(source_file, '[0-9]{{6}}') DESC, source_line) AS rn FROM lines)
  WHERE rn = 1 AND distrito IS NOT NULL AND day IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM latest
), counted AS (
  SELECT d.distrito, m.month, count(l.month) AS licences
  FROM (SELECT DISTINCT distrito FROM latest) d CROSS JOIN months m LEFT JOIN latest l ON l.distrito = d.distrito AND l.month = m.month
  GROUP BY d.distrito, m.month
)
SELECT distrito, month, licences,
       CAST(sum(licences) OVER (PARTITION BY distrito ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_12_months
FROM counted
"""


def activity_by_month(licences: DataFrame) -> DataFrame:
    """Licences per cleaned district and month, with the total of the last twelve.

    Every district has all months from the earliest to the latest of any, so
    quiet months show as 0.  Licences without a district or date are left out.
    """
    counted = (
        licences.where(F.col("desc_distrito_local").isNotNull() & F.col("Fecha_Dec_Lic").isNotNull())
        .groupBy(clean_text(F.col("desc_distrito_local")).alias("distrito"), F.trunc("Fecha_Dec_Lic", "month").alias("month"))
        .agg(F.count("*").alias("licences"))
    )
    first, last = counted.agg(F.min("month"), F.max("month")).first()
    month = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    every = counted.select("distrito").distinct().select("distrito", month.alias("month"))
    year = Window.partitionBy("distrito").orderBy("month").rowsBetween(-11, 0)
    return every.join(counted, ["distrito", "month"], "left").fillna(0, ["licences"]).withColumn(
        "last_12_months", F.sum("licences").over(year)
    )


def licence_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business activity over time: each licence counts once, in its latest state."""
    return activity_by_month(current_licences_upsert(spark, source_dir))
