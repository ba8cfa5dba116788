"""Taking in files as the sources deliver them.

Terraces and premises arrive as Latin-1 text, licences as UTF-8 text, all
separated by semicolons with the column names in the first line; the book
catalogue is one JSON record per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicstar.functions.nulls import SOURCE_COLUMNS, nullify_tokens
from civicstar.operators.inference import infer_types
from civicstar.plans.star import batch_of_lines, load_star
from civicstar.session import frozen_until_done
from civicstar.sources import schemas
from civicstar.sources.readers import read_delimited, read_json_lines
from civicstar.sources.warehouse import Warehouse

# Extract -> the names of its delivered files, and their encoding.
DELIMITED = {
    "terrazas": ("Terrazas*.csv*", "ISO-8859-1"),
    "locales": ("Locales*.csv*", "ISO-8859-1"),
    "licencias": ("Licencias_Locales*.csv*", "UTF-8"),
}
CATALOGUE = "books*.json*"


def store_extracts(spark: SparkSession, delivered: str, target: str) -> None:
    """Store the files of the folder ``delivered`` as the Parquet extracts that
    all jobs read, in the folder ``target``.  Extracts that exist are an error."""
    for table, (names, encoding) in DELIMITED.items():
        with frozen_until_done(spark):
            lines = read_delimited(spark, delivered, schemas.RAW_TABLES[table], encoding=encoding, path_glob=names)
            lines.write.parquet(f"{target}/{table}.parquet")
    with frozen_until_done(spark):
        read_json_lines(spark, delivered, schemas.BOOKS, CATALOGUE).write.parquet(f"{target}/books.parquet")


def typed_as_found(lines: DataFrame) -> DataFrame:
    """Delivered lines with null tokens as NULL and each text column as a whole
    number, a number or text, as its values allow."""
    return infer_types(nullify_tokens(lines))


# Text columns that hold numbers, which a delivery may write with or without a comma.
NUMBERS_AS_TEXT = {"Cod_Postal", "coordenada_x_local", "coordenada_y_local", "Superficie_ES", "Superficie_RA", "superficie_local"}


def delivered_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Lines of delivered files of an extract, typed by their values alone.

    Names and codes stay text even if they look like numbers.  An id or count
    that isn't a number is an error.  Values may hold line breaks, so each file is
    read by one task.
    """
    declared = [f for f in schemas.RAW_TABLES[table].fields if f.name not in SOURCE_COLUMNS]
    as_text = StructType([StructField(f.name, StringType()) for f in declared])
    lines = nullify_tokens(read_delimited(spark, path, as_text, encoding=DELIMITED[table][1], multi_line=True))
    names = [f.name for f in declared if isinstance(f.dataType, StringType) and f.name not in NUMBERS_AS_TEXT]
    typed = infer_types(lines, (*SOURCE_COLUMNS, *names))
    numbers = {f.name: f.dataType for f in declared if not isinstance(f.dataType, StringType)}
    for name in numbers:
        if isinstance(typed.schema[name].dataType, StringType):
            raise ValueError(f"{name} holds text in {path}")
    return typed.withColumns({name: F.col(name).cast(kind) for name, kind in numbers.items()})


def load_delivered_star(spark: SparkSession, terraces: str, licences: str, warehouse: Warehouse, batch_id: str) -> None:
    """Load the star from a terrace and a licence delivery."""
    load_star(batch_of_lines(delivered_lines(spark, terraces, "terrazas"), delivered_lines(spark, licences, "licencias")), warehouse, batch_id)
