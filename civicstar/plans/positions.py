"""A usable position for every premises, from whichever source has one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.text import clean_text
from civicstar.operators.dedup import keep_first
from civicstar.plans.common import CLEAN_SQL, LICENCIAS_FILE, LOCALES_FILE, NULL_TOKENS_SQL, TERRAZAS_FILE, raw_lines
from civicstar.plans.terrace_changes import CITY, POSITION_SQL
from civicstar.plans.terraces import parse_coordinates

BUILDING = ("id_distrito_local", "num_edificio", "street")

_INSIDE_SQL = f"x BETWEEN {CITY[0]} AND {CITY[1]} AND y BETWEEN {CITY[2]} AND {CITY[3]}"
_PLACED_SQL = f"""
SELECT id_local, arg_min(x, source_line) AS x, arg_min(y, source_line) AS y
FROM (SELECT id_local, source_line, {POSITION_SQL} FROM TABLE_NAME) WHERE {_INSIDE_SQL} GROUP BY id_local
"""
PREMISES_POSITIONS_SQL = f"""
WITH census AS (SELECT * FROM locales WHERE source_file = '{LOCALES_FILE}'),
lic AS (SELECT * FROM licencias WHERE source_file = '{LICENCIAS_FILE}'),
a AS ({_PLACED_SQL.replace("TABLE_NAME", "census")}),
b AS ({_PLACED_SQL.replace("TABLE_NAME", "terrazas")}),
c AS ({_PLACED_SQL.replace("TABLE_NAME", "lic")}),
premises AS (
  SELECT id_local, id_distrito_local, num_edificio,
         CASE WHEN desc_vial_edificio NOT IN {NULL_TOKENS_SQL} THEN nullif({CLEAN_SQL.format("desc_vial_edificio")}, '') END AS street
  FROM (SELECT *, row_number() OVER (PARTITION BY id_local ORDER BY source_line) AS rn FROM census) WHERE rn = 1
), d AS (
  SELECT id_distrito_local, num_edificio, street, avg(x) AS x, avg(y) AS y FROM premises JOIN a USING (id_local) GROUP BY ALL
)
SELECT p.id_local, coalesce(a.x, b.x, c.x, d.x) AS x, coalesce(a.y, b.y, c.y, d.y) AS y,
       CASE WHEN a.x IS NOT NULL THEN 'census' WHEN b.x IS NOT NULL THEN 'terrace'
            WHEN c.x IS NOT NULL THEN 'licence' WHEN d.x IS NOT NULL THEN 'building' END AS source
FROM premises p LEFT JOIN a USING (id_local) LEFT JOIN b USING (id_local) LEFT JOIN c USING (id_local)
LEFT JOIN d ON d.id_distrito_local = p.id_distrito_local AND d.num_edificio = p.num_edificio AND d.street = p.street
"""


def placed(lines: DataFrame, source: str) -> DataFrame:
    """The first position inside the city that ``lines`` have for each premises."""
    x, y = F.col("coordenada_x_local"), F.col("coordenada_y_local")
    usable = parse_coordinates(lines.select("id_local", "coordenada_x_local", "coordenada_y_local", "source_line")).where(
        F.col("id_local").isNotNull() & x.between(*CITY[:2]) & y.between(*CITY[2:])
    )
    return keep_first(usable, ["id_local"]).select("id_local", F.struct(x.alias("x"), y.alias("y"), F.lit(source).alias("source")).alias(source))


def positions(census: DataFrame, terraces: DataFrame, licences: DataFrame) -> DataFrame:
    """``x``, ``y`` and their ``source`` for every premises of the census.

    The census itself comes first, then its terraces, then its licences, and last
    the middle of the premises that the census places in the same building (same
    district, street and number).  All three are NULL where none has a position.
    """
    street = F.nullif(clean_text(F.col("desc_vial_edificio"), None), F.lit(""))
    first = keep_first(census.select("id_local", "id_distrito_local", "num_edificio", "desc_vial_edificio", "source_line"), ["id_local"])
    sources = {"census": census, "terrace": terraces, "licence": licences}
    found = reduce(
        lambda rows, one: rows.join(placed(one[1], one[0]), "id_local", "left"),
        sources.items(),
        first.select("id_local", "id_distrito_local", "num_edificio", street.alias("street")),
    )
    middle = F.struct(F.avg("census.x").alias("x"), F.avg("census.y").alias("y"), F.lit("building").alias("source"))
    buildings = found.where("census IS NOT NULL").groupBy(*BUILDING).agg(middle.alias("building"))
    # Premises without a full address match no building.
    return found.join(buildings, list(BUILDING), "left").select("id_local", F.coalesce(*sources, "building").alias("place")).select(
        "id_local", "place.*"
    )


def premises_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions of the premises of April 2021."""
    return positions(
        raw_lines(spark, source_dir, "locales", LOCALES_FILE),
        raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE),
        raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE),
    )
