"""The current-licence table, maintained by merging licence files in order.

Each key of the table holds the row of the newest file that has the key: its
first line there.  Files are as old as the yyyymm at the end of their names.
All waiting files are merged in one pass, and the order in which files arrive
does not matter, so applying any file again changes nothing.  A merge rewrites
only the parts of the table that hold keys of the new lines (see
:class:`civicstar.sources.warehouse.KeyedTable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.plans.common import LICENCE_KEY, raw_lines
from civicstar.plans.licences import type_licences
from civicstar.session import work_path
from civicstar.sources.warehouse import KeyedTable


def newest_rows(lines: DataFrame, keys=LICENCE_KEY) -> DataFrame:
    """One row per key: the first line of the newest file that has the key."""
    month = F.regexp_extract("source_file", r"(\d{6})(\.[^.]*)?$", 1)
    by_key = Window.partitionBy(*keys).orderBy(month.desc(), F.col("source_file").desc(), "source_line")
    return lines.withColumn("__rank", F.row_number().over(by_key)).where("__rank = 1").drop("__rank")


def current_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, LICENCE_KEY)


def apply_lines(table: KeyedTable, lines: DataFrame) -> set[str]:
    """Merge typed lines of any number of files into ``table``; returns the parts written."""
    return table.merge(lines, lambda rows: newest_rows(rows, table.keys))


def current_licences(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Apply every delivered file of ``lines`` to the table at ``root``."""
    table = current_table(spark, root)
    apply_lines(table, lines)
    return table.read(lines.schema)


def current_licences_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current licence table after merging every licence file."""
    lines = type_licences(raw_lines(spark, source_dir, "licencias"))
    return current_licences(spark, lines, work_path(spark, "current-licences"))
