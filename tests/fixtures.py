"""Builders of small raw extracts written to a temporary folder.

Every value here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from civicstar.sources import schemas


def _row(schema, values: dict) -> tuple:
    return tuple(values.get(f.name) for f in schema.fields)


def terrace(id_terraza, id_local, barrio, area, line, **extra):
    base = {
        "id_terraza": id_terraza, "id_local": id_local, "id_distrito_local": 1,
        "desc_distrito_local": "CENTRO", "id_barrio_local": 11, "desc_barrio_local": barrio,
        "desc_vial_edificio": "CALLE  MAYOR", "num_edificio": 3, "Cod_Postal": "28013",
        "coordenada_x_local": f"44{id_local},5", "coordenada_y_local": "4474000,25",
        "rotulo": f"BAR {id_local}", "desc_situacion_local": "Abierto", "DESC_NOMBRE": "MAYOR",
        "desc_situacion_terraza": "Abierta", "desc_periodo_terraza": "Anual",
        "desc_ubicacion_terraza": "Acera", "Superficie_ES": area, "mesas_es": 2, "sillas_es": 8,
        "source_file": "Terrazas_202104.csv", "source_line": line,
    }
    base.update(extra)
    return _row(schemas.TERRAZAS, base)


def licence(id_local, ref, sign, date, line, file="Licencias_Locales_202104.csv", **extra):
    base = {
        "id_local": id_local, "ref_licencia": ref, "rotulo": sign,
        "desc_tipo_licencia": "Licencia de actividad", "desc_tipo_situacion_licencia": "Concedida",
        "Fecha_Dec_Lic": date, "coordenada_x_local": "440000,5", "coordenada_y_local": "4474000,25",
        "desc_distrito_local": "CENTRO", "desc_barrio_local": "SOL", "desc_vial_edificio": "CALLE MAYOR",
        "num_edificio": 3, "desc_situacion_local": "Abierto",
        "source_file": file, "source_line": line,
    }
    base.update(extra)
    return _row(schemas.LICENCIAS, base)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write each ``name=rows`` as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def small_star(spark: SparkSession, folder: str) -> str:
    """Four terraces and five licence lines: one duplicate licence key, one
    terrace and one licence without a partner."""
    terraces = [
        terrace(1, 10, "SOL", "10,5", 1),
        terrace(2, 10, "SOL", "4", 2),
        terrace(3, 20, "GOYA", "7,25", 3),
        terrace(4, 30, None, "1", 4),
    ]
    licences = [
        licence(10, "A", "BAR X", "01/02/2020", 1),
        licence(10, "A", "BAR X", "05/05/2021", 2),
        licence(10, "B", "Bar X", "01/02/2020", 3),
        licence(20, "C", "CAFE", "03/04/2019", 4),
        licence(40, "D", "OTRO", "01/01/2018", 5),
    ]
    return write_tables(spark, folder, terrazas=terraces, licencias=licences)


def premises(id_local, status, line, file="Locales_202104.csv", **extra):
    base = {
        "id_local": id_local, "id_distrito_local": 1, "desc_distrito_local": "CENTRO",
        "id_barrio_local": 11, "desc_barrio_local": "SOL", "coordenada_x_local": "440000,5",
        "coordenada_y_local": "4474000,25", "desc_situacion_local": status, "Cod_Postal": "28013",
        "rotulo": f"BAR {id_local}", "source_file": file, "source_line": line,
    }
    base.update(extra)
    return _row(schemas.LOCALES, base)


def book(line, title, pages, authors=("Ann",)):
    base = {
        "_id": str(line * 7), "title": title, "isbn": f"{line:010d}", "pageCount": pages,
        "publishedDate": {"$date": "2009-04-01T00:00:00.000-0700"}, "status": "PUBLISH",
        "authors": list(authors), "categories": ["Java"], "longDescription": "Some\ttext",
        "source_file": "books.json", "source_line": line,
    }
    return _row(schemas.BOOKS, base)


def small_run(spark: SparkSession, folder: str) -> str:
    """The small star plus a two-census premises table and a tiny catalogue."""
    small_star(spark, folder)
    census = [premises(10, "Abierto", 1), premises(20, "Cerrado", 2),
              premises(10, "Cerrado ", 1, file="Locales_202204.csv")]
    books = [book(1, "  JAVA  in Action", 0), book(2, "Spark", 300), book(3, "Spark", 301, authors=())]
    return write_tables(spark, folder, locales=census, books=books)
