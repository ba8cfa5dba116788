"""Loading licence lines without stopping at bad ones.

Lines that the warehouse can't use go to a table of their own, as delivered and
with their faults; all others are loaded.  Nothing is lost: in each file, the
lines of both tables add up to those read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.dates import parse_day_first_date
from civicstar.functions.nulls import null_if_token_named, nullify_tokens
from civicstar.plans.common import LICENCE_KEY, NULL_TOKENS_SQL, raw_lines
from civicstar.plans.licences import type_licences
from civicstar.session import freeze, frozen_until_done, work_path

log = logging.getLogger(__name__)

FAULTS = ("bad_date", "unknown_premises")

LICENCE_QUARANTINE_LOAD_SQL = f"""
SELECT * FROM (
  SELECT source_file, source_line, id_local, ref_licencia, rotulo, Fecha_Dec_Lic,
         coalesce(Fecha_Dec_Lic NOT IN {NULL_TOKENS_SQL} AND NOT (
           regexp_full_match(Fecha_Dec_Lic, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
           AND try_strptime(Fecha_Dec_Lic, '%d/%m/%Y') IS NOT NULL), false) AS bad_date,
         id_local IS NULL OR id_local NOT IN (SELECT id_local FROM locales WHERE id_local IS NOT NULL) AS unknown_premises
  FROM licencias
) WHERE bad_date OR unknown_premises
"""


def with_faults(lines: DataFrame, premises: DataFrame) -> DataFrame:
    """Raw licence lines with one flag per fault, true or false: a date that is no
    real day, and premises that no line of ``premises`` has."""
    date = null_if_token_named("Fecha_Dec_Lic")
    known = premises.select(F.col("id_local").alias("__known")).distinct()
    return (
        lines.join(known, lines["id_local"] == known["__known"], "left")
        .withColumn("bad_date", date.isNotNull() & parse_day_first_date(date, strict=False).isNull())
        .withColumn("unknown_premises", F.col("__known").isNull())
        .drop("__known")
    )


def load_or_set_aside(lines: DataFrame, premises: DataFrame, root: str) -> None:
    """Write the good lines, typed, to ``root/licences``, the others to
    ``root/quarantine``, and the numbers of both per file to ``root/report``."""
    spark = lines.sparkSession
    with frozen_until_done(spark):
        checked = freeze(with_faults(lines, premises))
        bad = F.col(FAULTS[0]) | F.col(FAULTS[1])
        type_licences(nullify_tokens(checked.where(~bad).drop(*FAULTS))).write.parquet(f"{root}/licences")
        checked.where(bad).write.parquet(f"{root}/quarantine")
        counts = [F.count("*").alias("read"), F.count_if(~bad).alias("loaded"), F.count_if(bad).alias("set_aside")]
        checked.groupBy("source_file").agg(*counts).write.parquet(f"{root}/report")
    total = spark.read.parquet(f"{root}/report").agg(F.sum("read"), F.sum("set_aside")).first()
    log.warning("%s of %s licence lines set aside in %s/quarantine", total[1], total[0], root)


def licence_quarantine_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all licence files; return the lines set aside, with their faults."""
    root = work_path(spark, "licence-load")
    load_or_set_aside(raw_lines(spark, source_dir, "licencias", tokens=False), raw_lines(spark, source_dir, "locales"), root)
    return spark.read.parquet(f"{root}/quarantine").select("source_file", "source_line", *LICENCE_KEY, "Fecha_Dec_Lic", *FAULTS)
