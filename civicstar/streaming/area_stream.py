"""Running total of doubled terrace area per neighbourhood over a stream.

A streaming aggregation keeps one running sum per neighbourhood in the state
store, checkpointed with the source offsets, so after a restart no line is
counted twice.  Each micro-batch emits the complete result, written as
partition ``epoch=<batch id>`` (a replay rewrites its own partition); readers
take the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicstar.functions.nulls import null_if_token
from civicstar.functions.numbers import strict_decimal_comma
from civicstar.operators.aggregates import sum_by
from civicstar.session import work_path
from civicstar.sources import schemas
from civicstar.sources.readers import FILES_PER_BATCH, table_glob
from civicstar.sources.warehouse import path_exists

EPOCH = "epoch"

# The final totals equal the batch report over every terrace line.
NEIGHBOURHOOD_AREA_STREAM_SQL = """
SELECT desc_barrio_local,
       coalesce(sum(2 * CAST(replace(area, ',', '.') AS DOUBLE)), 0.0) AS Superficie_TO
FROM (
  SELECT desc_barrio_local,
         CASE WHEN Superficie_ES IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
                                     '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                                     '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL
              ELSE Superficie_ES END AS area
  FROM terrazas
  WHERE desc_barrio_local NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
                                  '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND',
                                  '-1.#QNAN', '1.#IND', '1.#QNAN')
)
GROUP BY desc_barrio_local
"""


def running_area(lines: DataFrame) -> DataFrame:
    """Streaming-safe aggregate: sum of twice the declared area per exact
    neighbourhood text (NULL and null tokens left out)."""
    barrio = null_if_token(F.col("desc_barrio_local"))
    area = strict_decimal_comma(null_if_token(F.col("Superficie_ES")), "Superficie_ES")
    parsed = lines.select(barrio.alias("desc_barrio_local"), (area + area).alias("area"))
    return sum_by(parsed, "desc_barrio_local", "area", "Superficie_TO")


def start_area_stream(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                      path_glob: str | None = None, schema: StructType = schemas.TERRAZAS,
                      files_per_batch: int = FILES_PER_BATCH):
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    totals = running_area(reader.parquet(landing))

    def write_epoch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(EPOCH, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(result_path)
        )

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete result of the stream."""
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], "desc_barrio_local string, Superficie_TO double")
    # A batch without totals writes no file, so the schema is declared.
    stored = spark.read.schema(f"desc_barrio_local string, Superficie_TO double, {EPOCH} long").parquet(result_path)
    latest = stored.agg(F.max(EPOCH)).scalar()
    return stored.where(F.col(EPOCH) == latest).select("desc_barrio_local", "Superficie_TO")


def stream_area(spark: SparkSession, landing: str, root: str, path_glob: str | None = None) -> DataFrame:
    query = start_area_stream(spark, landing, f"{root}/totals", f"{root}/_checkpoint", path_glob)
    query.awaitTermination()
    return read_totals(spark, f"{root}/totals")


def neighbourhood_area_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered terrace lines into running area totals per neighbourhood."""
    return stream_area(spark, table_glob(source_dir, "terrazas"), work_path(spark, "area-stream"))
