"""Declared schemas of the delivered extracts and of the warehouse tables.

Raw extracts are read with these schemas, never inferred: municipal numbers with
a decimal comma, day-first dates and postal codes stay text until a cleaning
step types them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
}


def _flat(spec: str) -> StructType:
    """A flat schema from "name TYPE, name TYPE, ..." (all fields nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


TERRAZAS = _flat(
    "id_terraza BIGINT, id_local BIGINT, id_distrito_local BIGINT, "
    "desc_distrito_local STRING, id_barrio_local BIGINT, desc_barrio_local STRING, "
    "desc_vial_edificio STRING, num_edificio BIGINT, Cod_Postal STRING, "
    "coordenada_x_local STRING, coordenada_y_local STRING, rotulo STRING, "
    "desc_situacion_local STRING, DESC_NOMBRE STRING, desc_situacion_terraza STRING, "
    "desc_periodo_terraza STRING, desc_ubicacion_terraza STRING, Superficie_ES STRING, "
    "mesas_es BIGINT, sillas_es BIGINT, Superficie_RA STRING, mesas_aux_es BIGINT, "
    "hora_ini_LJ_es STRING, hora_fin_LJ_es STRING, observaciones STRING, "
    "source_file STRING, source_line BIGINT"
)

LOCALES = _flat(
    "id_local BIGINT, id_distrito_local BIGINT, desc_distrito_local STRING, "
    "id_barrio_local BIGINT, desc_barrio_local STRING, id_seccion_censal_local BIGINT, "
    "coordenada_x_local STRING, coordenada_y_local STRING, id_tipo_acceso_local BIGINT, "
    "desc_tipo_acceso_local STRING, id_situacion_local BIGINT, desc_situacion_local STRING, "
    "id_vial_edificio BIGINT, clase_vial_edificio STRING, desc_vial_edificio STRING, "
    "num_edificio BIGINT, Cod_Postal STRING, rotulo STRING, nom_edificio STRING, "
    "cal_edificio STRING, num_acceso BIGINT, cal_acceso STRING, planta_local STRING, "
    "id_epigrafe BIGINT, desc_epigrafe STRING, superficie_local STRING, "
    "observaciones STRING, source_file STRING, source_line BIGINT"
)

LICENCIAS = _flat(
    "id_local BIGINT, ref_licencia STRING, rotulo STRING, desc_tipo_licencia STRING, "
    "desc_tipo_situacion_licencia STRING, Fecha_Dec_Lic STRING, "
    "coordenada_x_local STRING, coordenada_y_local STRING, desc_distrito_local STRING, "
    "desc_barrio_local STRING, desc_vial_edificio STRING, num_edificio BIGINT, "
    "desc_situacion_local STRING, id_agrupacion BIGINT, nombre_agrupacion STRING, "
    "desc_epigrafe_sec STRING, source_file STRING, source_line BIGINT"
)

BOOKS = StructType(
    _flat("_id STRING, title STRING, isbn STRING, pageCount BIGINT").fields
    + [StructField("publishedDate", StructType([StructField("$date", StringType(), True)]), True)]
    + _flat("thumbnailUrl STRING, shortDescription STRING, longDescription STRING, status STRING").fields
    + [
        StructField("authors", ArrayType(StringType(), True), True),
        StructField("categories", ArrayType(StringType(), True), True),
    ]
    + _flat("source_file STRING, source_line BIGINT").fields
)

DIM_FECHA = _flat(
    "id_fecha BIGINT, dia INT, mes INT, anio INT, fecha DATE"
)

DIM_LICENCIA = _flat(
    "id_licencia BIGINT, ref_licencia STRING, desc_tipo_licencia STRING, "
    "desc_tipo_situacion_licencia STRING"
)

DIM_UBICACION = _flat(
    "id_ubicacion BIGINT, desc_distrito STRING, desc_barrio STRING, "
    "desc_vial_edif STRING, num_edif BIGINT, cod_postal BIGINT, "
    "coordenadas_x DOUBLE, coordenadas_y DOUBLE"
)

DIM_TERRAZA = _flat(
    "id_terraza BIGINT, desc_nombre STRING, desc_situacion_terraza STRING, "
    "desc_periodo_terraza STRING, desc_ubicacion_terraza STRING"
)

DIM_LOCAL = _flat(
    "id_local BIGINT, rotulo STRING, desc_situacion_local STRING"
)

FACT_LICENCIAS_TERRAZAS = _flat(
    "id_fecha BIGINT, id_ubicacion BIGINT, id_licencia BIGINT, id_local BIGINT, "
    "id_terraza BIGINT, superficie_es DOUBLE, superficie_to DOUBLE, "
    "mesas BIGINT, sillas BIGINT"
)

RAW_TABLES = {
    "terrazas": TERRAZAS,
    "terrazas_202204": TERRAZAS,
    "locales": LOCALES,
    "licencias": LICENCIAS,
    "books": BOOKS,
    "stored_dim_fecha": DIM_FECHA,
    "stored_dim_licencia": DIM_LICENCIA,
    "stored_dim_ubicacion": DIM_UBICACION,
}

WAREHOUSE_TABLES = {
    "Dim_Fecha": DIM_FECHA,
    "Dim_Licencia": DIM_LICENCIA,
    "Dim_Ubicacion": DIM_UBICACION,
    "Dim_Terraza": DIM_TERRAZA,
    "Dim_Local": DIM_LOCAL,
    "Fact_Licencias_Terrazas": FACT_LICENCIAS_TERRAZAS,
}
