"""Readers for the delivered extracts.

Every reader declares its schema.  Parquet extracts keep the provenance columns
``source_file`` / ``source_line``; the delimited and JSON Lines readers derive
them from Spark's hidden ``_metadata`` column so that "first line" keeps a
meaning after the scan is split across tasks.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicstar.functions.nulls import SOURCE_COLUMNS, nullify_tokens
from civicstar.functions.numbers import integer_text
from civicstar.sources import schemas

# Case-sensitive file-name prefixes naming the delivered source families.
FAMILY_PREFIXES = ("Licencias_Locales", "Terrazas", "Locales", "books")

# Files that a stream takes into one micro-batch.
FILES_PER_BATCH = 1000


# Files whose first lines are read at the same time.  Only these lines are read
# outside tasks; they take as long as opening the files.
HEADERS_AT_ONCE = 32


def table_glob(source_dir: str, name: str) -> str:
    """Path pattern of an extract for a stream.

    File streams want a folder or a pattern; this one matches the extract
    whether it is a single file or a folder of part files.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_extract(spark: SparkSession, source_dir: str, name: str,
                 schema: StructType | None = None) -> DataFrame:
    """Read the Parquet extract ``<source_dir>/<name>.parquet`` with its declared schema."""
    declared = schema if schema is not None else schemas.RAW_TABLES[name]
    return spark.read.schema(declared).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def from_file(df: DataFrame, file_name: str) -> DataFrame:
    """Lines of one delivered file (pushed down to the Parquet scan)."""
    return df.where(F.col("source_file") == F.lit(file_name))


def starts_with(c: Column, prefix: str) -> Column:
    """Case-sensitive prefix test on a file name."""
    return F.startswith(c, F.lit(prefix))


def typed_read(spark: SparkSession, source_dir: str, name: str,
               postal_code: bool = True) -> DataFrame:
    """Raw lines with null tokens as NULL and, where present, the postal code
    as a bigint.  Other values stay as delivered."""
    df = nullify_tokens(read_extract(spark, source_dir, name))
    if postal_code and "Cod_Postal" in df.columns:
        df = df.withColumn("Cod_Postal", integer_text(F.col("Cod_Postal")))
    return df


def _header(spark: SparkSession, file: str, sep: str, encoding: str) -> tuple[str, ...]:
    """Column names in the first line of a delimited file; none if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, encoding)
        line = jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")], delimiter=sep), ())) if line else ()


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                   encoding: str = "UTF-8", path_glob: str | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Read header-first delimited files with a declared schema.

    Values go to the column that their file's header names, whatever its
    order; declared columns that a file lacks are NULL, and others are left
    out.  Files with the same header are read together.  A file that names
    none of the declared columns is an error.

    Doubled quotes are honoured; quoted line breaks need ``multi_line``, which
    makes each file one task (Spark cannot split such files), so it is off by
    default and large files are read in parallel splits.  ``latin-1`` is
    accepted as an alias of ISO-8859-1.  Provenance columns come from the
    scan: ``source_file`` is the file name and ``source_line`` the record's
    1-based position in it (split start, then position within the split).
    """
    fields = {f.name: f for f in schema.fields if f.name not in SOURCE_COLUMNS}
    enc = "ISO-8859-1" if encoding.lower().replace("_", "-") in ("latin-1", "latin1") else encoding
    options = {"header": True, "sep": sep, "encoding": enc, "quote": '"', "escape": '"',
               "multiLine": multi_line, "mode": "PERMISSIVE"}
    if path_glob:
        options["pathGlobFilter"] = path_glob
    listed = spark.read.schema(StructType(list(fields.values()))).options(**options).csv(path)
    jvm = spark.sparkContext._jvm
    layouts: dict[tuple[str, ...], list[str]] = {}
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString() for uri in listed.inputFiles()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in zip(files, pool.map(lambda f: _header(spark, f, sep, enc), files), strict=True):
            layouts.setdefault(names, []).append(file)
    layouts.pop((), None)
    parts = []
    for names, files in layouts.items():
        if not fields.keys() & set(names):
            raise ValueError(f"{files[0]} has none of the columns {', '.join(fields)}")
        layout = StructType([fields.get(n, StructField(n, StringType())) for n in names])
        lines = _located(spark.read.schema(layout).options(**options).csv(files))
        values = [F.col(n) if n in names else F.lit(None).cast(f.dataType).alias(n) for n, f in fields.items()]
        parts.append(lines.select(*values, *_PLACE))
    return _numbered(reduce(DataFrame.unionByName, parts) if parts else _located(listed), list(fields))


def read_json_lines(spark: SparkSession, path: str, schema: StructType,
                    path_glob: str | None = None) -> DataFrame:
    """Read JSON Lines records with a declared schema and provenance columns."""
    data_fields = [f for f in schema.fields if f.name not in SOURCE_COLUMNS]
    reader = spark.read.schema(StructType(data_fields))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.json(path)
    return _numbered(_located(lines), lines.columns)


# A record's file, the start of its split in the file, and its order in the split.
_PLACE = ("source_file", "__block", "__row")


def _located(df: DataFrame) -> DataFrame:
    """Add the place of each record to a file scan."""
    # The scan reports file names in percent encoding, where + is itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(
        "*",
        name.alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
    )


def _numbered(located: DataFrame, columns: list[str]) -> DataFrame:
    """Turn places into ``source_file`` and a 1-based ``source_line`` per file.

    The scan gives each record its split's start offset and a position that
    increases within a task; together they follow file order.  Numbering by
    that order within each file turns them into exact line positions.
    """
    from civicstar.operators.numbering import sequential_ids

    numbered = sequential_ids(located, list(_PLACE), "source_line", group="source_file")
    return numbered.select(*columns, "source_file", "source_line")
