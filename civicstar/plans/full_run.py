"""The whole batch run, from raw files to warehouse, returning its run log.

Every preparation job runs first, each to completion through Spark's no-op
sink so that every column (and so every strict parse) is evaluated; only then
is the star loaded, and the load itself stages and checks everything before
its first write.  A failing job therefore loads nothing.  Each delivered file
is profiled once: the same aggregate decides its sparse columns and gives the
logged pruning figures.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.operators.dedup import duplicate_audit
from civicstar.operators.quality import prune_with_audit
from civicstar.plans import catalogue, snapshots, terraces
from civicstar.plans.common import (
    BOOKS_FILE,
    LICENCE_KEY,
    LICENCIAS_FILE,
    LOCALES_FILE,
    TERRAZAS_FILE,
    log_normalised,
    raw_lines,
)
from civicstar.plans.integration import cleaned_sides
from civicstar.plans.licences import deduplicate_licences, type_licences
from civicstar.plans.star import Batch, batch_of, load_star
from civicstar.plans.terraces import parse_coordinates, postal_code_number
from civicstar.session import freeze, work_path
from civicstar.sources.readers import read_extract
from civicstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOG_SCHEMA = "item string, subject string, value bigint"


def _run(name: str, df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()
    log.info("job %s completed", name)


def run_batch(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run every job on ``source_dir``, load ``warehouse``, return the run log."""
    pruned, figures, line_counts = {}, [], {}
    for table, file_name, tokens in (
        ("terrazas", TERRAZAS_FILE, True),
        ("locales", LOCALES_FILE, True),
        ("licencias", LICENCIAS_FILE, True),
        ("books", BOOKS_FILE, False),
    ):
        lines = raw_lines(spark, source_dir, table, file_name, tokens=tokens)
        pruned[table], n_lines, dropped = prune_with_audit(lines, SOURCE_COLUMNS)
        line_counts[table] = n_lines
        figures += [("columns_dropped", file_name, len(dropped)),
                    ("cells_dropped", file_name, len(dropped) * n_lines)]

    normalised = freeze(terraces.normalise_terraces(pruned["terrazas"], pruned=True))
    typed_licences = type_licences(pruned["licencias"])
    kept = freeze(deduplicate_licences(typed_licences))
    jobs = {
        "neighbourhood_area_report": terraces.neighbourhood_area_report(spark, source_dir),
        "catalogue_cleaning": catalogue.catalogue_cleaning(spark, source_dir),
        "terrace_log_normalised_copy": log_normalised(parse_coordinates(postal_code_number(pruned["terrazas"]))),
        "premises_log_normalised_copy": log_normalised(parse_coordinates(postal_code_number(pruned["locales"]))),
        "licence_log_normalised_copy": log_normalised(typed_licences),
        "catalogue_log_normalised_copy": log_normalised(pruned["books"]),
        "licence_snapshot_consolidation": snapshots.licence_snapshot_consolidation(spark, source_dir),
        "premises_snapshot_consolidation": snapshots.premises_snapshot_consolidation(spark, source_dir),
        "terrace_snapshot_consolidation": snapshots.terrace_snapshot_consolidation(spark, source_dir),
        "catalogue_snapshot_consolidation": snapshots.catalogue_snapshot_consolidation(spark, source_dir),
    }
    for name, df in jobs.items():
        _run(name, df)

    loaded = load_star(Batch(*cleaned_sides(normalised, kept)), warehouse, batch_of(LICENCIAS_FILE)).rows_loaded

    lic_lines = raw_lines(spark, source_dir, "licencias", LICENCIAS_FILE).select("source_file", *LICENCE_KEY)
    dup_rows = duplicate_audit(lic_lines, LICENCE_KEY).select(
        F.lit("duplicates_removed").alias("item"), F.col("source_file").alias("subject"),
        F.col("removed").cast("bigint").alias("value"),
    )
    lines_read = reduce(DataFrame.unionByName, [
        read_extract(spark, source_dir, t).groupBy("source_file").agg(F.count(F.lit(1)).alias("value"))
        for t in ("terrazas", "locales", "licencias", "books")
    ]).select(F.lit("lines_read").alias("item"), F.col("source_file").alias("subject"), "value")
    counted = spark.createDataFrame(
        figures + [("rows_loaded", table, int(n)) for table, n in loaded.items()], LOG_SCHEMA
    )
    return reduce(DataFrame.unionByName, [counted, dup_rows, lines_read])


def etl_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The project's single entry point: the batch run into a fresh warehouse."""
    return run_batch(spark, source_dir, Warehouse(spark, work_path(spark, "warehouse")))
