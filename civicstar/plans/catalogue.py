"""Book catalogue jobs: cleaning, sequential ids, log copy and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.functions.text import clean_text, stringify
from civicstar.operators.numbering import sequential_ids
from civicstar.operators.quality import drop_sparse_columns
from civicstar.plans.common import BOOKS_FILE, log_normalised, raw_lines
from civicstar.session import work_path
from civicstar.sources import schemas
from civicstar.sources.delimited import export_and_read_back
from civicstar.sources.readers import read_json_lines

PROVENANCE_ORDER = ("source_file", "source_line")

# Each catalogue line's position in delivery order.
CATALOGUE_SEQUENTIAL_IDS_SQL = """
SELECT source_file, source_line, row_number() OVER (ORDER BY source_file, source_line) AS _id FROM books
"""


def impute_zero_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Zeros become the mean of the non-zero, non-null values, truncated toward
    zero; NULLs stay NULL; with no usable value zeros become NULL.  The mean is
    a one-row scalar subquery."""
    c = F.col(column)
    mean = df.agg(F.avg(F.when(c != 0, c))).scalar()
    return df.withColumn(column, F.when(c == 0, mean.cast("bigint")).otherwise(c))


def renumber(df: DataFrame, id_col: str = "_id", order=PROVENANCE_ORDER) -> DataFrame:
    """Overwrite ``id_col`` with 1..N in delivery order, without gaps."""
    return sequential_ids(df.drop(id_col), list(order), id_col).select(*df.columns)


def clean_catalogue(lines: DataFrame) -> DataFrame:
    """Drop sparse columns, impute unknown page counts, renumber ids, then turn
    every other non-numeric column into cleaned text (NULL as 'nan')."""
    pruned = drop_sparse_columns(lines, SOURCE_COLUMNS)
    if "pageCount" not in pruned.columns:
        raise ValueError("pageCount is missing or too sparse; page counts cannot be imputed")
    imputed = renumber(impute_zero_with_mean(pruned, "pageCount"))
    types = {f.name: f.dataType for f in imputed.schema.fields}
    out = []
    for c in imputed.columns:
        if c in SOURCE_COLUMNS:
            continue
        if c == "_id" or isinstance(types[c], NumericType):
            out.append(F.col(c))
        else:
            out.append(clean_text(stringify(F.col(c), types[c])).alias(c))
    return imputed.select(*out)


def catalogue_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned book catalogue: sparse columns dropped, unknown (zero) page
    counts imputed with the truncated mean, ids renumbered 1..N in delivery
    order, and every other column turned into lower-case, whitespace-collapsed
    text (lists and structs as compact JSON, NULL as 'nan')."""
    return clean_catalogue(raw_lines(spark, source_dir, "books", tokens=False))


def clean_delivered_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned catalogue from JSON Lines files, in file order.

    Ids may be numbers, objects or text from record to record, and fields may
    be missing; no record is lost.
    """
    return clean_catalogue(read_json_lines(spark, path, schemas.BOOKS))


def catalogue_sequential_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue line with its 1..N position in delivery order."""
    lines = raw_lines(spark, source_dir, "books", tokens=False).select(*PROVENANCE_ORDER)
    return sequential_ids(lines, list(PROVENANCE_ORDER), "_id")


def catalogue_log_normalised_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-scaled copy of the raw catalogue (page counts before imputation)."""
    lines = raw_lines(spark, source_dir, "books", BOOKS_FILE, tokens=False)
    return log_normalised(drop_sparse_columns(lines, SOURCE_COLUMNS))


def catalogue_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the cleaned catalogue as delimited text and read it back."""
    return export_and_read_back(catalogue_cleaning(spark, source_dir), work_path(spark, "catalogue-csv"))
