"""Zones of terraces that stand close to each other.

The city is cut into square cells so small that any two terraces of a cell are
neighbours.  A zone is then a set of connected cells, and the work grows with
the occupied cells, not with pairs of terraces.  Two cells are connected if
their closest terraces are neighbours.  Those are found among the outermost
terraces of each column (or row) of whole centimetres, so a crowded cell
compares a bounded number of points.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.numbers import strict_decimal_comma
from civicstar.operators.components import connected_components
from civicstar.operators.dedup import keep_first
from civicstar.plans.common import TERRAZAS_FILE, raw_lines
from civicstar.plans.terrace_changes import CITY
from civicstar.plans.terraces import parse_coordinates
from civicstar.session import freeze

# Centimetres between neighbours, and the side of a cell whose diagonal is no longer.
REACH = 5000
SIDE = isqrt(REACH**2 // 2)
# Steps to the cells above or to the right that can hold a neighbour.
STEPS = [
    (dx, dy)
    for dx in range(3)
    for dy in range(-2, 3)
    if (dx, dy) > (0, 0) and sum(((abs(d) - 1) * SIDE + 1) ** 2 for d in (dx, dy) if d) <= REACH**2
]


def _connected_cells(places: DataFrame) -> DataFrame:
    """Pairs of cells, `a` and `b`, that hold neighbours of each other."""
    links = []
    # Cells in different rows meet at the ends of their columns, cells of one row at the ends of its lines.
    for along, across, steps in (("x", "y", [s for s in STEPS if s[1]]), ("y", "x", [s for s in STEPS if not s[1]])):
        ends = places.groupBy("column", "row", along).agg(F.min(across).alias("low"), F.max(across).alias("high"))
        step = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in steps]))
        near = ends.withColumn("step", step).select(
            (F.col("column") + F.col("step.dx")).alias("column"),
            (F.col("row") + F.col("step.dy")).alias("row"),
            (F.col("step.dy") >= 0).alias("forward"),
            F.struct("column", "row").alias("origin"),
            F.col(along).alias("from_along"),
            F.when(F.col("step.dy") >= 0, F.col("high")).otherwise(F.col("low")).alias("from_across"),
        )
        forward = F.explode(F.array(F.lit(True), F.lit(False)))
        far = ends.withColumn("forward", forward).withColumn("across", F.expr("if(forward, low, high)"))
        met = near.join(far, ["column", "row", "forward"]).where(
            (F.col(along) - F.col("from_along")) ** 2 + (F.col("across") - F.col("from_across")) ** 2 <= REACH**2
        )
        links.append(met.select(_cell("origin.column", "origin.row").alias("a"), _cell("column", "row").alias("b")))
    return links[0].union(links[1]).distinct()


def _cell(column: str, row: str):
    return F.shiftleft(F.col(column), 32) + F.col(row)


def zones_of(lines: DataFrame) -> DataFrame:
    """The zone of every terrace: a chain of terraces leads from each to each
    other one in it, with 50 metres or less between one and the next.

    `zone` is the lowest terrace id in it, with its number of `terraces` and
    their declared area.  The first line of a terrace counts.  Terraces without
    a usable position in the city are left out; an area that is no number fails
    the job.
    """
    area = strict_decimal_comma(F.col("Superficie_ES"), "Superficie_ES").alias("area")
    used = lines.select("id_terraza", "coordenada_x_local", "coordenada_y_local", area, "source_line")
    first = parse_coordinates(keep_first(used, ["id_terraza"]))
    x, y = F.col("coordenada_x_local"), F.col("coordenada_y_local")
    placed = first.where(x.between(*CITY[:2]) & y.between(*CITY[2:])).select(
        "id_terraza", "area", F.round(x * 100).cast("long").alias("x"), F.round(y * 100).cast("long").alias("y")
    )
    column, row = F.floor(F.col("x") / SIDE), F.floor(F.col("y") / SIDE)
    terraces = freeze(placed.withColumns({"column": column, "row": row}).withColumn("cell", _cell("column", "row")))
    roots = connected_components(freeze(_connected_cells(terraces)))
    cells = (
        terraces.groupBy("cell")
        .agg(F.min("id_terraza").alias("lowest"), F.count("*").alias("members"), F.sum("area").alias("area"))
        .join(roots.withColumnRenamed("node", "cell"), "cell", "left")
        .withColumn("root", F.coalesce("root", "cell"))
    )
    zones = cells.groupBy("root").agg(
        F.min("lowest").alias("zone"),
        F.sum("members").alias("terraces"),
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("superficie_es"),
    )
    # Freezing adds up each zone once, so its terraces can't differ in the last digit.
    of_cell = freeze(cells.select("cell", "root").join(freeze(zones), "root").drop("root"))
    return terraces.select("id_terraza", "cell").join(of_cell, "cell").drop("cell")


def terrace_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones of the April 2021 terraces."""
    return zones_of(raw_lines(spark, source_dir, "terrazas", TERRAZAS_FILE))
