"""Terraces of two years compared, and positions that can't be right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.numbers import strict_decimal_comma
from civicstar.functions.text import clean_text
from civicstar.operators.dedup import keep_first
from civicstar.plans.common import CLEAN_SQL, LOCALES_2022_FILE, LOCALES_FILE, NULL_TOKENS_SQL, TERRAZAS_FILE, raw_lines
from civicstar.plans.terraces import parse_coordinates

# The city in UTM metres: lowest and highest easting, lowest and highest northing.
CITY = (420_000, 460_000, 4_455_000, 4_505_000)
# Metres between a terrace and its premises beyond which one of them is misplaced.
FAR = 100

_FIRST_TERRACES_SQL = f"""
SELECT id_terraza, CASE WHEN v.b NOT IN {NULL_TOKENS_SQL} THEN {CLEAN_SQL.format("v.b")} END AS barrio,
       CASE WHEN v.a NOT IN {NULL_TOKENS_SQL} THEN CAST(replace(v.a, ',', '.') AS DOUBLE) END AS area
FROM (SELECT id_terraza, arg_min(struct_pack(b := desc_barrio_local, a := Superficie_ES), source_line) AS v
      FROM TABLE_NAME GROUP BY id_terraza)
"""
TERRACE_AREA_CHANGE_SQL = f"""
WITH older AS ({_FIRST_TERRACES_SQL.replace("TABLE_NAME", "terrazas")}),
newer AS ({_FIRST_TERRACES_SQL.replace("TABLE_NAME", "terrazas_202204")})
SELECT barrio, coalesce(sum(a), 0.0) AS area_2021, coalesce(sum(b), 0.0) AS area_2022,
       coalesce(sum(opened), 0.0) AS opened, coalesce(sum(closed), 0.0) AS closed
FROM (
  SELECT barrio, area AS a, NULL AS b, NULL AS opened,
         CASE WHEN id_terraza NOT IN (SELECT id_terraza FROM newer) THEN area END AS closed FROM older
  UNION ALL
  SELECT barrio, NULL, area, CASE WHEN id_terraza NOT IN (SELECT id_terraza FROM older) THEN area END, NULL FROM newer
) WHERE barrio IS NOT NULL GROUP BY barrio
"""

_NUMBER_SQL = "CASE WHEN regexp_full_match(replace({0}, ',', '.'), '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') THEN CAST(trim(replace({0}, ',', '.')) AS DOUBLE) END"
POSITION_SQL = f"{_NUMBER_SQL.format('coordenada_x_local')} AS x, {_NUMBER_SQL.format('coordenada_y_local')} AS y"
TERRACE_COORDINATE_OUTLIERS_SQL = f"""
WITH terraces AS (
  SELECT source_file, source_line, id_terraza, id_local, {POSITION_SQL}, '{LOCALES_FILE}' AS census FROM terrazas
  UNION ALL
  SELECT source_file, source_line, id_terraza, id_local, {POSITION_SQL}, '{LOCALES_2022_FILE}' FROM terrazas_202204
), places AS (
  SELECT source_file AS census, id_local, {POSITION_SQL}
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, id_local ORDER BY source_line) AS rn FROM locales) WHERE rn = 1
), measured AS (
  SELECT t.*, p.x AS census_x, p.y AS census_y, sqrt((t.x - p.x) ** 2 + (t.y - p.y) ** 2) AS distance,
         coalesce(t.x NOT BETWEEN {CITY[0]} AND {CITY[1]}, false) OR coalesce(t.y NOT BETWEEN {CITY[2]} AND {CITY[3]}, false) AS outside
  FROM terraces t LEFT JOIN places p ON p.census = t.census AND p.id_local = t.id_local
)
SELECT source_file, source_line, id_terraza, id_local, x, y, census_x, census_y, distance, outside,
       coalesce(distance > {FAR}, false) AS far
FROM measured WHERE outside OR distance > {FAR}
"""


def area_change(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Declared area per cleaned neighbourhood in both files, and the part of it
    that ``opened`` (terraces only in the newer file) or ``closed`` (only in the older).

    The first line of a terrace stands for it in each file.  Both files meet in
    one grouping by terrace, which tells at once whether the other file has it.
    Text that is no area fails the job.
    """
    def first_lines(lines: DataFrame, year: str) -> DataFrame:
        area = strict_decimal_comma(F.col("Superficie_ES"), "Superficie_ES")
        first = keep_first(lines.select("id_terraza", "desc_barrio_local", area.alias("area"), "source_line"), ["id_terraza"])
        place = F.struct(F.lit(year).alias("year"), clean_text(F.col("desc_barrio_local"), None).alias("barrio"), "area")
        return first.select("id_terraza", place.alias("place"))

    both = first_lines(older, "older").union(first_lines(newer, "newer"))
    places = both.groupBy("id_terraza").agg(F.collect_list("place").alias("places"))  # two at most
    rows = places.select((F.size("places") == 1).alias("alone"), F.inline("places")).where(F.col("barrio").isNotNull())

    def total(year: str, name: str, alone: bool = False) -> Column:
        counts = (F.col("year") == year) & F.col("alone") if alone else F.col("year") == year
        return F.coalesce(F.sum(F.when(counts, F.col("area"))), F.lit(0.0)).alias(name)

    return rows.groupBy("barrio").agg(
        total("older", "area_2021"), total("newer", "area_2022"), total("newer", "opened", True), total("older", "closed", True)
    )


def terrace_area_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terrace area per neighbourhood in April 2021 and April 2022."""
    return area_change(raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE), raw_lines(spark, source_dir, "terrazas_202204"))


def coordinate_outliers(terraces: DataFrame, census: DataFrame) -> DataFrame:
    """Terrace lines ``outside`` the city, or ``far`` from where the census has
    their premises (its first line).  Both flags are true or false, never NULL.

    A missing or unreadable coordinate is no outlier.
    """
    located = parse_coordinates(terraces).select(
        "source_file", "source_line", "id_terraza", "id_local",
        F.col("coordenada_x_local").alias("x"), F.col("coordenada_y_local").alias("y"),
    )
    first = keep_first(census.select("id_local", "coordenada_x_local", "coordenada_y_local", "source_line"), ["id_local"])
    places = parse_coordinates(first).select(
        F.col("id_local").alias("of"), F.col("coordenada_x_local").alias("census_x"), F.col("coordenada_y_local").alias("census_y")
    )
    x, y = F.col("x"), F.col("y")
    outside = ~(F.coalesce(x.between(*CITY[:2]), F.lit(True)) & F.coalesce(y.between(*CITY[2:]), F.lit(True)))
    distance = F.hypot(x - F.col("census_x"), y - F.col("census_y"))
    return (
        located.join(places, located["id_local"] == places["of"], "left").drop("of")
        .withColumns({"distance": distance, "outside": outside})
        .withColumn("far", F.coalesce(F.col("distance") > FAR, F.lit(False)))
        .where("outside OR far")
    )


def terrace_coordinate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Misplaced terraces of both years, each checked against that year's census."""
    pairs = (("terrazas", LOCALES_FILE), ("terrazas_202204", LOCALES_2022_FILE))
    older, newer = (
        coordinate_outliers(raw_lines(spark, source_dir, table), raw_lines(spark, source_dir, "locales", census)) for table, census in pairs
    )
    return older.union(newer)
