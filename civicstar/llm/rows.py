"""Helpers shared by the corpus operators: row identity, ASCII lower case,
word counts and running totals that no single task has to compute."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.session import freeze

ROW = "__row"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word is a run of characters other than the space and the five ASCII
#: control characters that count as white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Lists of more files than this are left to Spark to join; fewer take some 200 MB at most.
MOST_LISTED = 1_000_000


def _parquet_files(df: DataFrame) -> list[str] | None:
    """The files of a frame that only selects from Parquet files; None for others."""
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return None
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or not plan.toString().endswith("] parquet\n"):
        return None
    # One call brings all names over; reading the array takes a call for each.
    mapper = df.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    files = sorted(json.loads(mapper.writeValueAsString(plan.relation().location().inputFiles())))
    # A file that is read twice gives two rows for each place in it.
    return files if len(set(files)) == len(files) else None


def stored(df: DataFrame) -> DataFrame:
    """`df` if it only selects from Parquet files, else a stored copy of it.

    `with_row_id` gives the result the same ids each time.
    """
    return df if _parquet_files(df) is not None else freeze(df)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add `__row`, unique per row: the number of its file and its place in there.

    Neither depends on how Spark splits the files into tasks, which changes with
    the number of cores.  So a table has the same ids whenever it is read.  Other
    frames are stored first; to number one twice, pass it through `stored` before.
    """
    df = stored(df)
    # The two sources of paths write an empty host differently.
    path = lambda column: F.replace(column, F.lit(":///"), F.lit(":/"))
    listed = _parquet_files(df)
    names = pa.table({"__file": np.arange(len(listed)), "__listed": pa.array(listed, pa.string())})
    files = df.sparkSession.createDataFrame(names)
    if len(listed) <= MOST_LISTED:
        files = F.broadcast(files)
    place = df.metadataColumn("_metadata")
    placed = df.withColumns({"__path": path(place["file_path"]), "__index": place["row_index"]})
    missing = F.raise_error(F.concat(F.lit("File not listed: "), "__path")).cast("long")
    row = F.shiftleft("__file", 40) + F.col("__index")
    return (
        placed.join(files, F.col("__path") == path(F.col("__listed")), "left")
        # The last value is never reached.  It makes the column non-nullable: joins then
        # need no null filters, which would keep Spark from sharing shuffles between them.
        .withColumn(ROW, F.coalesce(row, missing, F.lit(-1)))
        .drop("__path", "__index", "__file", "__listed")
    )


#: Groups with more rows are joined by broadcast.  There is at most one for that many rows.
LARGE_GROUP = 1_000_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of `rows` with a stored table of their groups, which has one
    row per key and the number of its rows in the column `size`.

    No group, however large, sends all its rows to one task.
    """
    large = F.broadcast(groups.where(F.col(size) > LARGE_GROUP))
    small = groups.where(F.col(size) <= LARGE_GROUP)
    return rows.join(large, keys).unionByName(rows.join(large, keys, "left_anti").join(small, keys))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    `lower` has a fast path for pure ASCII text, where both agree; only text
    with other characters goes through the slower character map.
    """
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(
    rows: DataFrame, group: str, order: str, value: str, total: str, rows_per_bucket: int = 4096
) -> DataFrame:
    """Add `total`: the sum of `value` over the rows of `group` that come before
    this one in the order of `order`, a column of 64-bit hashes.

    Hash ranges cut every group into buckets of about `rows_per_bucket` rows;
    their sums give each bucket its start, and windows only run inside buckets.
    So a group may hold any share of the rows.  `rows` is read twice and must
    be a stored table with a `__row` column, which breaks ties.
    """
    buckets = max(1, math.ceil(rows.count() / rows_per_bucket))
    # The upper 31 bits of the hash, scaled to the number of buckets.
    bucket = F.shiftrightunsigned(F.shiftrightunsigned(F.col(order), 33) * F.lit(buckets), 31)
    rows = rows.withColumn("__bucket", bucket)
    sums = rows.groupBy(group, "__bucket").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        group, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start")
    )
    inside = (
        Window.partitionBy(group, "__bucket")
        .orderBy(order, ROW)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [group, "__bucket"])
        .withColumn(total, F.col("__start") + F.col("__inside"))
        .drop("__bucket", "__start", "__inside")
    )
