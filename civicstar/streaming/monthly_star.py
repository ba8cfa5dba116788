"""Keep the star current while terrace and licence files land in any order.

Two file streams store the lines of both families as they land, split by the
month in the file name.  A batch replayed after a restart rewrites its own part,
so no line is lost or stored twice.  Every month that then has both of its files
and was not loaded before goes through the star load, which adds new members
only and replaces the month's own fact rows.  A month is marked as loaded last:
one that stopped half-way is loaded again, with the same result.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicstar.functions.nulls import nullify_tokens
from civicstar.plans.star import SPECS, batch_of_lines, load_star
from civicstar.session import work_path
from civicstar.sources import schemas
from civicstar.sources.readers import FILES_PER_BATCH, table_glob
from civicstar.sources.warehouse import BATCH_COLUMN, FACT_TABLE, Warehouse, path_exists

log = logging.getLogger(__name__)

BATCH = "ingest_batch"
MONTH = "month"
#: Months that a task writes side by side; with more, it sorts the rest of its lines.
MONTHS_AT_ONCE = 8


def complete_months(terraces: DataFrame, licences: DataFrame) -> DataFrame:
    """The months that both families have lines of.

    Every task reduces its lines to their months first, so that no task has to
    take in all lines of one month.
    """
    sides = [df.select(MONTH, F.lit(n).alias("side")) for n, df in enumerate((terraces, licences))]
    found = sides[0].union(sides[1]).where(F.col(MONTH) != "").groupBy(MONTH)
    return found.agg(F.min("side").alias("first"), F.max("side").alias("last")).where("first < last").select(MONTH)


class MonthlyStar:
    """The star under ``root``, with the lines landed for it and its progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")

    def _start_landing(self, landing: str, family: str, schema: StructType):
        """A stream that stores the lines landed in ``landing``, then stops."""
        lines = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing)
        month = F.regexp_extract("source_file", r"(\d{6})(\.[^.]*)?$", 1).alias(MONTH)

        def store(batch: DataFrame, batch_id: int) -> None:
            # A file has one month, so a task can keep a writer open for each of its
            # months instead of sorting its lines in memory.  The session is the stream's own.
            batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", MONTHS_AT_ONCE)
            (
                batch.select("*", month, F.lit(batch_id).alias(BATCH))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH, MONTH)
                .parquet(f"{self.root}/{family}")
            )

        return (
            lines.writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{self.root}/_checkpoint/{family}")
            .trigger(availableNow=True)
            .start()
        )

    def _landed(self, family: str, schema: StructType) -> DataFrame:
        declared = StructType([*schema.fields, StructField(MONTH, StringType())])
        path = f"{self.root}/{family}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], declared)
        return self.spark.read.schema(declared).parquet(path)

    def update(self, terraces: str, licences: str) -> list[str]:
        """Take in the files landed since the last call under both path patterns
        and load the months that became complete; returns those months.

        A month with text that the load refuses stays out, is logged and is
        tried again by the next call.  Any other failure stops the call.
        """
        families = {"terraces": (terraces, schemas.TERRAZAS), "licences": (licences, schemas.LICENCIAS)}
        for stream in [self._start_landing(path, family, schema) for family, (path, schema) in families.items()]:
            stream.awaitTermination()
        sides = [self._landed(family, schema) for family, (_, schema) in families.items()]
        loaded = []
        for month in sorted(r[MONTH] for r in complete_months(*sides).collect()):
            done = f"{self.root}/loaded/{month}"
            if path_exists(self.spark, f"{done}/_SUCCESS"):
                continue
            lines = [nullify_tokens(side.where(F.col(MONTH) == month).drop(MONTH)) for side in sides]
            if self._load(month, *lines):
                self.spark.range(1).write.mode("overwrite").parquet(done)
                loaded.append(month)
        return loaded

    def _load(self, month: str, terraces: DataFrame, licences: DataFrame) -> bool:
        try:
            load_star(batch_of_lines(terraces, licences), self.warehouse, month)
        except PySparkException as error:
            # Only the strict parsers of the load raise this condition.
            if "USER_RAISED_EXCEPTION" not in str(error):
                raise
            log.warning("month %s stays out: %s", month, str(error).splitlines()[0])
            return False
        return True

    def rows(self) -> DataFrame:
        """The fact rows of all months, with the date, licence and neighbourhood
        of the members that they point to."""
        fact = self.warehouse.read(FACT_TABLE)
        for table, shown in (("Dim_Fecha", "fecha"), ("Dim_Licencia", "ref_licencia"), ("Dim_Ubicacion", "desc_barrio")):
            id_col = SPECS[table].id_col
            fact = fact.join(self.warehouse.read(table).select(id_col, shown), id_col, "left")
        return fact.select(
            F.col(BATCH_COLUMN).cast("int").alias("batch"), "id_fecha", "id_ubicacion", "id_licencia", "fecha", "ref_licencia",
            "desc_barrio", "id_local", "id_terraza", "superficie_es", "superficie_to", "mesas", "sillas",
        )


def monthly_star_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all delivered terrace and licence files into a fresh star."""
    star = MonthlyStar(spark, work_path(spark, "monthly-star"))
    star.update(table_glob(source_dir, "{terrazas,terrazas_202204}"), table_glob(source_dir, "licencias"))
    return star.rows()
