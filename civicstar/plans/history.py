"""The history of each licence over the delivered snapshots.

A licence keeps a version for as long as successive files hold it with the same
type and status.  Files are ordered by the month in their names, so it doesn't
matter in which order they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.functions.text import clean_text
from civicstar.operators.dedup import keep_first
from civicstar.plans.common import CLEAN_SQL, LICENCE_KEY, raw_lines, tokens_to_null_sql

STATE = ("desc_tipo_licencia", "desc_tipo_situacion_licencia")

# Runs of successive snapshots with an unchanged licence.  Within a run, the
# number of the snapshot grows as fast as that of the line.
LICENCE_HISTORY_SQL = f"""
WITH snapshots AS (
  SELECT source_file, month, row_number() OVER w AS n, lead(month) OVER w AS next_month
  FROM (SELECT DISTINCT source_file, CAST(regexp_extract(source_file, '([0-9]{{6}})[.]', 1) AS INT) AS month FROM licencias)
  WINDOW w AS (ORDER BY month, source_file)
), lines AS (
  SELECT id_local, source_file, source_line,
         {tokens_to_null_sql(("ref_licencia", "rotulo", *STATE))}
  FROM licencias
), firsts AS (
  SELECT id_local, ref_licencia, rotulo, n, month, next_month,
         {", ".join(f"{CLEAN_SQL.format(c)} AS {c}" for c in STATE)}
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, id_local, ref_licencia, rotulo ORDER BY source_line) AS rn
        FROM lines) JOIN snapshots USING (source_file)
  WHERE rn = 1
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY id_local, ref_licencia, rotulo, {", ".join(STATE)} ORDER BY n) AS run
  FROM firsts
)
SELECT id_local, ref_licencia, rotulo, {", ".join(STATE)},
       arg_min(month, n) AS valid_from,
       CASE WHEN max(n) < (SELECT max(n) FROM snapshots) THEN arg_max(next_month, n) END AS valid_to
FROM runs GROUP BY id_local, ref_licencia, rotulo, {", ".join(STATE)}, run
"""


def file_month(name: Column) -> Column:
    """The yyyymm at the end of a delivered file's name, as a number."""
    return F.regexp_extract(name, r"(\d{6})(\.[^.]*)?$", 1).try_cast("int")


def snapshots(lines: DataFrame) -> DataFrame:
    """`source_file`, its number `snapshot` by month, its `month` and the
    `next_month` delivered; one row per file."""
    # This window sorts file names, not lines.
    by_month = Window.orderBy("month", "source_file")
    files = lines.select("source_file").distinct().withColumn("month", file_month(F.col("source_file")))
    return files.select(
        "source_file", "month", F.row_number().over(by_month).alias("snapshot"), F.lead("month").over(by_month).alias("next_month")
    )


def versions(lines: DataFrame, keys=LICENCE_KEY, state=STATE) -> DataFrame:
    """One row per key and run of successive snapshots that hold it in the same
    cleaned ``state``: the month of the first one as ``valid_from``, and that of
    the snapshot after the last as ``valid_to``, NULL for the newest.

    The first line of a key stands for it in each file.  A key that a file
    lacks ends there; if it comes back, that is a new version.
    """
    first = keep_first(lines.select(*keys, *state, "source_file", "source_line"), ["source_file", *keys])
    held = first.select(*keys, *[clean_text(F.col(c)).alias(c) for c in state], "source_file").join(snapshots(lines), "source_file")
    by_key = Window.partitionBy(*keys).orderBy("snapshot")
    before = F.lag(F.struct("snapshot", *state)).over(by_key)
    goes_on = before == F.struct(F.col("snapshot") - 1, *state)
    started = held.withColumn("version", F.count_if(~F.coalesce(goes_on, F.lit(False))).over(by_key))
    return started.groupBy(*keys, "version").agg(
        *[F.first(c).alias(c) for c in state],
        F.min_by("month", "snapshot").alias("valid_from"),
        F.max_by("next_month", "snapshot").alias("valid_to"),
    ).drop("version")


def licence_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every type and status that a licence had, and from when until when."""
    return versions(raw_lines(spark, source_dir, "licencias"))
