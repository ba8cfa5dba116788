"""A Parquet warehouse: one folder per table under a root path.

Dimensions only ever grow by appended files, so stored members and their ids
are never rewritten.  Fact rows are partitioned by ``batch_id`` and written with
dynamic partition overwrite: a batch's rows replace that batch's earlier rows
(a re-run or a restart never doubles them), other batches stay untouched, and
Spark's commit protocol keeps a half-written batch in a hidden staging folder
until the job commits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicstar.sources import schemas

BATCH_COLUMN = "batch_id"
FACT_TABLE = "Fact_Licencias_Terrazas"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class KeyedTable:
    """A table under ``root``, split by a hash of its keys.

    A merge rewrites only the parts that its rows fall into, as the next version
    ``v=<n>``.  Each part is read from the newest version that has it.  A
    version counts once Spark committed it (its ``_SUCCESS`` marker exists), so
    readers never see a half-written merge and a failed one leaves the table as
    it was.  ``parts`` must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.parts = parts

    def versions(self) -> list[str]:
        """Folders of the committed versions, oldest first."""
        names = sorted(n for n in list_folders(self.spark, self.root) if n.startswith("v="))
        return [f"{self.root}/{n}" for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def folders(self) -> dict[str, str]:
        """Name of each part that has rows, and the folder that holds it now."""
        return {part: f"{version}/{part}" for version in self.versions() for part in list_folders(self.spark, version)}

    def read(self, schema: StructType) -> DataFrame:
        found = list(self.folders().values())
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def merge(self, rows: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Bring ``rows`` together with the stored rows of their parts and store
        what ``choose`` keeps of both; returns the names of the parts written."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).alias("part")
        touched = {f"part={r['part']}" for r in rows.select(part).distinct().collect()}
        stored = [folder for name, folder in self.folders().items() if name in touched]
        both = rows.union(self.spark.read.schema(rows.schema).parquet(*stored)) if stored else rows
        number = len(list_folders(self.spark, self.root)) + 1
        # Large parts are written by several tasks, small ones share one.
        kept = choose(both).select("*", part).hint("rebalance", "part")
        kept.write.mode("errorifexists").partitionBy("part").parquet(f"{self.root}/v={number:06d}")
        return touched


class Warehouse:
    """Tables of the terrace-licence star stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 tables: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables if tables is not None else schemas.WAREHOUSE_TABLES)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> StructType:
        base = self.tables[table]
        if table == FACT_TABLE:
            return StructType(base.fields + [StructField(BATCH_COLUMN, StringType())])
        return base

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """The stored rows, or an empty table with the declared schema."""
        schema = self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def seed(self, table: str, df: DataFrame) -> None:
        """Replace a dimension's contents (used to set up a warehouse's state)."""
        cols = [f.name for f in self.tables[table].fields]
        df.select(*cols).write.mode("overwrite").parquet(self.path(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, leaving the stored files in place."""
        cols = [f.name for f in self.tables[table].fields]
        df.select(*cols).write.mode("append").parquet(self.path(table))

    def replace_batch(self, df: DataFrame, batch_id: str, table: str = FACT_TABLE) -> None:
        """Write ``df`` as batch ``batch_id`` of a batch-partitioned table,
        replacing only that batch's earlier rows."""
        cols = [f.name for f in self.tables[table].fields]
        (
            df.select(*cols, F.lit(batch_id).alias(BATCH_COLUMN))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path(table))
        )
