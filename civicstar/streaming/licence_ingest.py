"""Ingest licence files as they land, into a table of licence versions.

A file-source stream picks up the files that have landed, many in one
micro-batch.  Each batch is typed and reduced to the first line per (file,
licence key); reading the table does so again, for delivered files whose lines
came in several batches.  A batch is written as partition
``ingest_batch=<id>`` with dynamic overwrite.  The stream's checkpoint records
which files each batch holds; a batch replayed after a restart rewrites its
own partition, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicstar.functions.nulls import nullify_tokens
from civicstar.operators.dedup import keep_first
from civicstar.plans.common import LICENCE_KEY
from civicstar.plans.licences import type_licences
from civicstar.session import work_path
from civicstar.sources import schemas
from civicstar.sources.readers import FILES_PER_BATCH, table_glob
from civicstar.sources.warehouse import path_exists

BATCH = "ingest_batch"
VERSION_KEY = ("source_file", *LICENCE_KEY)


def licence_versions(batch: DataFrame) -> DataFrame:
    """Typed lines reduced to the first line per (file, licence key)."""
    typed = type_licences(nullify_tokens(batch))
    return keep_first(typed, list(VERSION_KEY), ("source_line",))


def start_ingest(spark: SparkSession, landing: str, versions_path: str, checkpoint: str,
                 path_glob: str | None = None, schema: StructType = schemas.LICENCIAS,
                 files_per_batch: int = FILES_PER_BATCH):
    """Start the ingest stream over the Parquet files landing in ``landing``;
    returns the running query (trigger: all available files, then stop)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    stream = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            licence_versions(batch)
            .withColumn(BATCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(versions_path)
        )

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_versions(spark: SparkSession, versions_path: str,
                  schema: StructType = schemas.LICENCIAS) -> DataFrame:
    """The licence-versions table: one row per (file, licence key)."""
    typed_schema = licence_versions(spark.createDataFrame([], schema)).schema
    if not path_exists(spark, versions_path):
        return spark.createDataFrame([], typed_schema)
    # A batch without lines writes no file, so the schema is declared.
    stored = spark.read.schema(typed_schema).parquet(versions_path)
    # A file split over several batches still yields its first line per key.
    return keep_first(stored, list(VERSION_KEY), ("source_line",)).select(*typed_schema.fieldNames())


def ingest_licence_files(spark: SparkSession, landing: str, root: str,
                         path_glob: str | None = None) -> DataFrame:
    """Run the ingest over everything landed so far and return the versions."""
    query = start_ingest(spark, landing, f"{root}/versions", f"{root}/_checkpoint", path_glob)
    query.awaitTermination()
    return read_versions(spark, f"{root}/versions")


def licence_file_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered licence lines into the licence-versions table."""
    return ingest_licence_files(spark, table_glob(source_dir, "licencias"), work_path(spark, "licence-ingest"))
