"""Finding the premises of licences that name none the census knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.nulls import null_if_token_named
from civicstar.functions.text import clean_text
from civicstar.operators.joins import anti_join
from civicstar.plans.common import CLEAN_SQL, NULL_TOKENS_SQL, raw_lines

_ADDRESS_SQL = ", ".join(
    f"CASE WHEN {c} NOT IN {NULL_TOKENS_SQL} THEN nullif({CLEAN_SQL.format(c)}, '') END AS {name}"
    for c, name in (("desc_vial_edificio", "street"), ("rotulo", "sign"))
)
LICENCE_PREMISES_MATCH_SQL = f"""
WITH places AS (SELECT DISTINCT id_local, num_edificio, {_ADDRESS_SQL} FROM locales),
lines AS (
  SELECT source_file, source_line, id_local, ref_licencia, num_edificio, {_ADDRESS_SQL} FROM licencias
  WHERE id_local IS NULL OR id_local NOT IN (SELECT id_local FROM locales WHERE id_local IS NOT NULL)
)
SELECT l.source_file, l.source_line, l.id_local, l.ref_licencia, count(DISTINCT p.id_local) AS candidates,
       CASE WHEN count(DISTINCT p.id_local) = 1 THEN min(p.id_local) END AS matched_id_local
FROM lines l LEFT JOIN places p ON p.num_edificio = l.num_edificio AND p.street = l.street AND p.sign = l.sign
GROUP BY ALL
"""

_ADDRESS = ("num_edificio", "street", "sign")


def _with_address(lines: DataFrame) -> DataFrame:
    """Add the cleaned ``street`` and ``sign``; NULL where there is no text."""
    columns = {"street": "desc_vial_edificio", "sign": "rotulo"}
    return lines.withColumns(
        {name: F.nullif(clean_text(null_if_token_named(c), None), F.lit("")) for name, c in columns.items()}
    )


def match_premises(licences: DataFrame, census: DataFrame) -> DataFrame:
    """Licence lines without a premises in the census, with the number of
    premises that have their street, number and sign, and the id if there is one only.

    A missing part of the address matches nothing.  Premises are counted per
    address before the join, so an address shared by many costs one row.
    """
    lost = _with_address(anti_join(licences, census, ["id_local"], null_safe=False))
    places = _with_address(census).select("id_local", *_ADDRESS).dropna().distinct()
    counted = places.groupBy(*_ADDRESS).agg(F.count("*").alias("candidates"), F.min("id_local").alias("found"))
    return lost.join(counted, list(_ADDRESS), "left").select(
        "source_file",
        "source_line",
        "id_local",
        "ref_licencia",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("found")).alias("matched_id_local"),
    )


def licence_premises_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match the licences of all files that can't be joined by their premises id."""
    licences, census = (raw_lines(spark, source_dir, t, tokens=False) for t in ("licencias", "locales"))
    return match_premises(licences, census)
