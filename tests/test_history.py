"""Licence versions over snapshots that skip, change and bring back licences."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicstar.plans.history import licence_history
from tests.fixtures import licence, write_tables


def held(month, line, ref, status, sign="BAR"):
    return licence(1, ref, sign, "01/02/2020", line, file=f"Licencias_Locales_{month}.csv", desc_tipo_situacion_licencia=status)


def test_gaps_returns_and_changes(spark, scratch):
    lines = [
        held(202204, 1, "same", "Concedida "), held(202104, 1, "same", "CONCEDIDA"), held(202110, 9, "same", "concedida"),
        held(202104, 2, "gone", "Concedida"),
        held(202104, 3, "back", "Concedida"), held(202204, 3, "back", "Concedida"),
        held(202104, 4, "moved", "Concedida"), held(202110, 4, "moved", None), held(202204, 4, "moved", "Concedida"),
        held(202110, 5, "new", "Concedida"), held(202110, 6, "new", "Cerrada"), held(202204, 5, "new", "Concedida"),
        held(202110, 7, None, "NA", sign=None), held(202204, 7, "NA", "NA", sign=""),
    ]
    source = write_tables(spark, scratch, licencias=lines)
    got = licence_history(spark, source)
    rows = got.select("ref_licencia", "desc_tipo_situacion_licencia", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("same", "concedida", 202104, None),
        ("gone", "concedida", 202104, 202110),
        ("back", "concedida", 202104, 202110), ("back", "concedida", 202204, None),
        ("moved", "concedida", 202104, 202110), ("moved", "nan", 202110, 202204), ("moved", "concedida", 202204, None),
        ("new", "concedida", 202110, None),
        (None, "nan", 202110, None),
    ], key=str)
    assert got.where(F.col("desc_tipo_licencia") != "licencia de actividad").count() == 0
