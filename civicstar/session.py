"""Session helpers: the shared work folder and lineage cuts.

Jobs that write (warehouse loads, exports, streaming checkpoints) or that must
freeze an intermediate result (range-partitioned numbering) use folders under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  The setting
is read from the session; a local session without one gets a fresh temporary
folder, which is only meaningful in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder.  Only a local session
    without either gets a private temporary folder (one per application); a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running civicstar jobs on a cluster"
            )
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="civicstar-work-")
        root = _LOCAL_ROOTS[sc.applicationId]
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/civicstar/{label}-{uuid.uuid4().hex[:12]}"


#: Folders that `freeze` has made inside each open `frozen_until_done` block.
_SCOPES: list[list[str]] = []


@contextmanager
def frozen_until_done(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `freeze` stores inside this block when it ends.

    For jobs whose results are stored elsewhere by then.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.remove(made)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and read it back, cutting its lineage.

    Used where a result must not change if recomputed (sampled range bounds,
    generated ids) and where every strict parse must have run before a write.
    One job computes each partition once (a reliable RDD checkpoint would
    compute an unpersisted input twice), and the read-back is column-pruned.
    """
    spark = df.sparkSession
    path = work_path(spark, "frozen")
    for made in _SCOPES:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
