"""Inputs shared by the jobs: delivered file names and typed line sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from civicstar.functions.nulls import SOURCE_COLUMNS, nullify_tokens
from civicstar.functions.numbers import log_scale
from civicstar.sources.readers import from_file, read_extract

# Delivered files of the April 2021 run and the April 2022 snapshots.
TERRAZAS_FILE = "Terrazas_202104.csv"
LOCALES_FILE = "Locales_202104.csv"
LOCALES_2022_FILE = "Locales_202204.csv"
LICENCIAS_FILE = "Licencias_Locales_202104.csv"
LICENCIAS_2022_FILE = "Licencias_Locales_202204.csv"
BOOKS_FILE = "books.json"

# The keep-first key of a licence line: premises, licence reference and sign.
LICENCE_KEY = ("id_local", "ref_licencia", "rotulo")

# The null tokens and the text cleaning as DuckDB SQL fragments, for the
# statements that restate jobs independently in tests.
NULL_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', "
    "'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN')"
)
_SPACE_SQL = "[\\s\\x0b\\x1c-\\x1f\\x{85}\\p{Z}]"
CLEAN_SQL = "trim(regexp_replace(lower(coalesce({0}, 'nan')), '[\\s\\x0b\\x1c-\\x1f\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"
KEEP_FIRST_LICENCES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT l.*, row_number() OVER (PARTITION BY id_local, ref_licencia, rotulo ORDER BY source_line) AS rn
  FROM (
    SELECT id_local,
           CASE WHEN ref_licencia IN {NULL_TOKENS_SQL} THEN NULL ELSE ref_licencia END AS ref_licencia,
           CASE WHEN rotulo IN {NULL_TOKENS_SQL} THEN NULL ELSE rotulo END AS rotulo,
           CASE WHEN desc_distrito_local IN {NULL_TOKENS_SQL} THEN NULL ELSE desc_distrito_local END AS desc_distrito_local,
           CASE WHEN desc_tipo_licencia IN {NULL_TOKENS_SQL} THEN NULL ELSE desc_tipo_licencia END AS desc_tipo_licencia,
           CASE WHEN desc_tipo_situacion_licencia IN {NULL_TOKENS_SQL} THEN NULL
                ELSE desc_tipo_situacion_licencia END AS desc_tipo_situacion_licencia,
           CASE WHEN Fecha_Dec_Lic IN {NULL_TOKENS_SQL} THEN NULL
                ELSE strptime(Fecha_Dec_Lic, '%d/%m/%Y')::DATE END AS Fecha_Dec_Lic,
           source_file, source_line
    FROM licencias WHERE source_file = '{{file}}'
  ) l
) WHERE rn = 1
"""



def tokens_to_null_sql(columns: Iterable[str]) -> str:
    """A DuckDB select list turning null tokens into NULL in ``columns``."""
    return ", ".join(
        f"CASE WHEN {c} IN {NULL_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}" for c in columns
    )


def typed_select_sql(schema: StructType, postal_code: bool = True, source: bool = True) -> str:
    """A DuckDB select list for a raw table: null tokens as NULL in text
    columns and, with ``postal_code``, Cod_Postal as a signed whole number."""
    items = []
    for f in schema.fields:
        name = f.name
        if name in SOURCE_COLUMNS:
            if source:
                items.append(name)
            continue
        if not isinstance(f.dataType, StringType):
            items.append(name)
            continue
        value = f"CASE WHEN {name} IN {NULL_TOKENS_SQL} THEN NULL ELSE {name} END"
        if postal_code and name == "Cod_Postal":
            trimmed = f"regexp_replace({value}, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g')"
            value = f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END"
        items.append(f"{value} AS {name}")
    return ", ".join(items)


# Last day covered by the April 2021 licence file.
LICENCIAS_2021_CUTOFF = "2021-04-30"


def raw_lines(spark: SparkSession, source_dir: str, table: str, file_name: str | None = None,
              tokens: bool = True) -> DataFrame:
    """Lines of ``table`` (optionally one delivered file), null tokens as NULL."""
    df = read_extract(spark, source_dir, table)
    if file_name is not None:
        df = from_file(df, file_name)
    return nullify_tokens(df) if tokens else df


def without_source(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in SOURCE_COLUMNS])


def log_normalised(df: DataFrame, exclude: Iterable[str] = ("source_line",)) -> DataFrame:
    """Every numeric column except ``exclude`` as ln(1 + x) after sentinel removal."""
    skip = set(exclude)
    targets = {
        f.name: log_scale(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in skip
    }
    return df.withColumns(targets) if targets else df
