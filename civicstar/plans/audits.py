"""Data-quality audits over the delivered files: pruning, null profiles,
coordinate quality and source-family listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.nulls import SOURCE_COLUMNS, is_token
from civicstar.functions.numbers import lenient_decimal_comma
from civicstar.operators.inference import column_types
from civicstar.operators.quality import drop_sparse_columns, null_profile, pruning_audit
from civicstar.operators.sets import union_by_name
from civicstar.plans.common import BOOKS_FILE, LICENCIAS_FILE, LOCALES_FILE, NULL_TOKENS_SQL, TERRAZAS_FILE, raw_lines
from civicstar.sources import schemas
from civicstar.sources.readers import FAMILY_PREFIXES, read_extract

MUNICIPAL_TABLES = ("terrazas", "locales", "licencias")

# The files whose pruning the batch run reports, with the table holding each.
AUDITED_FILES = (
    ("terrazas", TERRAZAS_FILE),
    ("locales", LOCALES_FILE),
    ("licencias", LICENCIAS_FILE),
    ("books", BOOKS_FILE),
)

# Lines and unparseable or missing coordinates per delivered file, for DuckDB
# over the raw tables.
COORDINATE_QUALITY_BY_FILE_SQL = """
WITH raw AS (
  SELECT source_file, coordenada_x_local AS x, coordenada_y_local AS y FROM terrazas
  UNION ALL SELECT source_file, coordenada_x_local, coordenada_y_local FROM locales
  UNION ALL SELECT source_file, coordenada_x_local, coordenada_y_local FROM licencias
), flagged AS (
  SELECT source_file,
         x IS NULL OR NOT regexp_matches(replace(x, ',', '.'),
             '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$') AS x_null,
         y IS NULL OR NOT regexp_matches(replace(y, ',', '.'),
             '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$') AS y_null,
         x IS NULL OR x IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
             'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') AS x_missing,
         y IS NULL OR y IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
             'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') AS y_missing
  FROM raw
)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE x_null) AS x_null,
       count(*) FILTER (WHERE y_null) AS y_null,
       count(*) FILTER (WHERE x_null AND NOT x_missing) AS x_bad,
       count(*) FILTER (WHERE y_null AND NOT y_missing) AS y_bad
FROM flagged GROUP BY source_file
"""

def _column_types_sql(table: str) -> str:
    parts = []
    for name in schemas.RAW_TABLES[table].fieldNames():
        if name not in SOURCE_COLUMNS:
            text = f"CASE WHEN CAST({name} AS VARCHAR) NOT IN {NULL_TOKENS_SQL} THEN CAST({name} AS VARCHAR) END"
            parts.append(f"SELECT source_file, '{name}' AS \"column\", {text} AS v FROM {table}")
    return " UNION ALL ".join(parts)


# Type and number of values of every column in every municipal file.
DELIVERED_COLUMN_TYPES_SQL = f"""
SELECT source_file, "column", count(v) AS non_null,
       CASE WHEN count(v) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(v, '\\s*[+-]?\\d+\\s*') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL)
                 FILTER (v IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')) THEN 'double'
            ELSE 'string' END AS type
FROM ({" UNION ALL ".join(_column_types_sql(t) for t in ("terrazas", "terrazas_202204", "locales", "licencias"))})
GROUP BY source_file, "column"
"""

# Files of each source family (case-sensitive name prefix) with line counts.
SOURCE_FAMILY_SELECT_SQL = """
WITH files AS (
  SELECT source_file, count(*) AS lines FROM (
    SELECT source_file FROM terrazas UNION ALL SELECT source_file FROM locales
    UNION ALL SELECT source_file FROM licencias UNION ALL SELECT source_file FROM books
  ) GROUP BY source_file
), families AS (
  SELECT * FROM (VALUES ('Licencias_Locales'), ('Terrazas'), ('Locales'), ('books')) f(family)
)
SELECT family, source_file, lines FROM files JOIN families ON starts_with(source_file, family)
"""


def _audited(spark: SparkSession, source_dir: str, fn) -> DataFrame:
    parts = [
        fn(read_extract(spark, source_dir, table), file_name, table in MUNICIPAL_TABLES)
        for table, file_name in AUDITED_FILES
    ]
    return reduce(DataFrame.unionByName, parts)


def dataset_pruning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per audited file: lines, sparse columns dropped and cells discarded."""
    return _audited(
        spark, source_dir, lambda df, name, tokens: pruning_audit(df, [name], tokens=tokens)
    )


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per audited file and column: non-null values, lines, keep-or-drop."""
    def profile(df: DataFrame, name: str, tokens: bool) -> DataFrame:
        prof = null_profile(df.where(F.col("source_file") == name), ["source_file"], tokens=tokens)
        return prof.select(F.col("source_file").alias("dataset"), "column", "non_null", "lines", "kept")

    return _audited(spark, source_dir, profile)


def coordinate_quality(df: DataFrame) -> DataFrame:
    """Per file: lines, coordinates giving NULL under the lenient rule, and
    those among them that held real text (not NULL, not a null token)."""
    def flags(c: str) -> tuple:
        raw = F.col(c)
        is_null = lenient_decimal_comma(raw).isNull()
        bad = is_null & raw.isNotNull() & ~is_token(raw)
        return F.count(F.when(is_null, 1)), F.count(F.when(bad, 1))

    xn, xb = flags("coordenada_x_local")
    yn, yb = flags("coordenada_y_local")
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        xn.alias("x_null"), yn.alias("y_null"), xb.alias("x_bad"), yb.alias("y_bad"),
    )


def coordinate_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparseable coordinates per delivered municipal file."""
    cols = ["source_file", "coordenada_x_local", "coordenada_y_local"]
    lines = reduce(
        DataFrame.unionByName,
        [read_extract(spark, source_dir, t).select(*cols) for t in MUNICIPAL_TABLES],
    )
    return coordinate_quality(lines)


def family_files(files: DataFrame, prefixes=FAMILY_PREFIXES) -> DataFrame:
    """(family, source_file, lines) for each file whose name starts with a
    family prefix (case-sensitive)."""
    matches = F.filter(
        F.array(*[F.lit(p) for p in prefixes]),
        lambda p: F.startswith(F.col("source_file"), p),
    )
    return files.select(F.explode(matches).alias("family"), "source_file", "lines")


def source_family_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files of each source family with their line counts."""
    per_file = reduce(
        DataFrame.unionByName,
        [
            read_extract(spark, source_dir, t).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
            for t in (*MUNICIPAL_TABLES, "books")
        ],
    )
    files = per_file.groupBy("source_file").agg(F.sum("lines").cast("bigint").alias("lines"))
    return family_files(files)


def tables_without_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """All lines of the four raw tables, each without its columns that are less
    than half filled, stacked by column name.

    Null tokens count as missing for that decision only; values stay as
    delivered.  Catalogue text has no null tokens.
    """
    return union_by_name([
        drop_sparse_columns(read_extract(spark, source_dir, table), tokens=table != "books")
        for table in ("terrazas", "locales", "licencias", "books")
    ])


def delivered_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and number of values of each column of each delivered municipal
    file, by its text: shows columns that change type from one file to the next."""
    tables = ("terrazas", "terrazas_202204", "locales", "licencias")
    return reduce(DataFrame.unionByName, [column_types(raw_lines(spark, source_dir, t)) for t in tables])
