"""Readers, delimited export, the current-licence merge and the streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicstar.plans import audits, current, terraces
from civicstar.plans.licences import type_licences
from civicstar.functions.nulls import nullify_tokens
from civicstar.sources import schemas
from civicstar.sources.delimited import export_and_read_back
from civicstar.sources.readers import read_delimited, read_json_lines
from civicstar.streaming import area_stream, licence_ingest
from tests.fixtures import licence, terrace


def test_delimited_round_trip_keeps_awkward_values(spark, scratch):
    rows = [
        (1, 'say "hi", then go', dt.date(2020, 2, 1), 0.1 + 0.2),
        (2, "  padded\tand\nmulti-line  ", None, -1e-300),
        (3, None, dt.date(1999, 12, 31), 440123.456789012),
        (4, "ñandú, €", dt.date(2021, 4, 30), None),
    ]
    df = spark.createDataFrame(rows, "id long, txt string, d date, x double")
    back = export_and_read_back(df, f"{scratch}/out")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    first = open(sorted(os.path.join(f"{scratch}/out", f) for f in os.listdir(f"{scratch}/out")
                        if f.endswith(".csv"))[0], encoding="utf-8").readline()
    assert first.strip() == "id,txt,d,x"


def test_latin1_reader_with_line_positions(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    text = 'id_local;rotulo;Superficie_ES\n1;"Peña ""x"" y";1,5\n2;BAR;NA\n3;"multi\nline";7\n'
    with open(f"{folder}/Terrazas_202104.csv", "wb") as fh:
        fh.write(text.encode("latin-1"))
    with open(f"{folder}/Other_202104.csv", "wb") as fh:
        fh.write(b"id_local;rotulo;Superficie_ES\n9;X;1\n")
    schema = schemas._flat("id_local BIGINT, rotulo STRING, Superficie_ES STRING, source_file STRING, source_line BIGINT")
    df = read_delimited(spark, folder, schema, encoding="latin-1", path_glob="Terrazas*", multi_line=True)
    got = sorted(map(tuple, df.collect()))
    assert got == [(1, 'Peña "x" y', "1,5", "Terrazas_202104.csv", 1),
                   (2, "BAR", "NA", "Terrazas_202104.csv", 2),
                   (3, "multi\nline", "7", "Terrazas_202104.csv", 3)]


def test_json_lines_reader(spark, scratch):
    folder = f"{scratch}/json"
    os.makedirs(folder)
    with open(f"{folder}/books.json", "w", encoding="utf-8") as fh:
        fh.write('{"_id": 17, "title": "A", "authors": ["x", ""]}\n{"_id": {"$oid": "ab"}, "title": "B", "authors": []}\n')
    df = read_json_lines(spark, folder, schemas.BOOKS)
    got = sorted((r["_id"], r["title"], tuple(r["authors"]), r["source_line"]) for r in df.collect())
    assert got == [("17", "A", ("x", ""), 1), ('{"$oid": "ab"}', "B", (), 2)]


def _typed_licences(spark, rows):
    return type_licences(nullify_tokens(spark.createDataFrame(rows, schemas.LICENCIAS)))


def test_current_licences_merge_and_reapply(spark, scratch):
    early = [licence(1, "A", "BAR", "01/02/2020", 1, file="L_202104.csv"),
             licence(1, "A", "BAR", "02/02/2020", 2, file="L_202104.csv"),
             licence(2, "B", None, "NA", 3, file="L_202104.csv")]
    late = [licence(1, "A", "BAR", "03/03/2021", 1, file="L_202204.csv", desc_tipo_situacion_licencia="Cerrada"),
            licence(3, "C", "NEW", "04/04/2021", 2, file="L_202204.csv")]
    lines = _typed_licences(spark, early + late)
    result = current.current_licences(spark, lines, f"{scratch}/cur")
    got = {(r["id_local"], r["ref_licencia"]): (r["source_file"], r["source_line"]) for r in result.collect()}
    assert got == {(1, "A"): ("L_202204.csv", 1), (2, "B"): ("L_202104.csv", 3), (3, "C"): ("L_202204.csv", 2)}
    table = current.current_table(spark, f"{scratch}/cur")
    rows = lambda: sorted(map(tuple, table.read(lines.schema).collect()), key=str)
    before = rows()
    for name in ("L_202204.csv", "L_202104.csv"):
        current.apply_lines(table, lines.where(F.col("source_file") == name))
        assert rows() == before


def test_a_small_file_rewrites_a_small_share(spark, scratch):
    early = [licence(i, "A", "BAR", "01/02/2020", i, file="L_202104.csv") for i in range(500)]
    late = [licence(i, "A", "BAR", "03/03/2021", i, file="L_202204.csv") for i in (7, 8, 1000)]
    table = current.current_table(spark, f"{scratch}/cur")
    assert table.read(schemas.LICENCIAS).count() == 0
    assert len(current.apply_lines(table, _typed_licences(spark, early))) == len(table.folders()) > 50
    untouched = set(table.folders().values())
    lines = _typed_licences(spark, late)
    written = current.apply_lines(table, lines)
    assert len(written) <= 3 and len(untouched - set(table.folders().values())) <= 3
    got = {r["id_local"]: r["source_file"][2:8] for r in table.read(lines.schema).collect()}
    assert got == {i: "202204" if i in (7, 8, 1000) else "202104" for i in (*range(500), 1000)}


def _write_landing(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_area_stream_restart_counts_once(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/stream"
    a = [terrace(1, 10, "SOL", "10,5", 1), terrace(2, 10, "SOL", "4", 2)]
    b = [terrace(3, 20, "GOYA", "7,25", 3), terrace(4, 30, None, "1", 4), terrace(5, 20, "NA", "2", 5)]
    c = [terrace(6, 20, "GOYA", None, 6), terrace(7, 40, "Sol ", "1,5", 7)]
    _write_landing(spark, landing, "part-a", a, schemas.TERRAZAS)
    _write_landing(spark, landing, "part-b", b, schemas.TERRAZAS)
    area_stream.stream_area(spark, f"{landing}/*", root)
    _write_landing(spark, landing, "part-c", c, schemas.TERRAZAS)
    got = {r[0]: r[1] for r in area_stream.stream_area(spark, f"{landing}/*", root).collect()}
    assert got == {"SOL": 29.0, "GOYA": 14.5, "Sol ": 3.0}
    whole = spark.createDataFrame(a + b + c, schemas.TERRAZAS)
    batch = {r[0]: r[1] for r in terraces.area_report(nullify_tokens(whole)).collect()}
    assert batch == got


def test_licence_ingest_restart_no_loss_no_repeat(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/ingest"
    f1 = [licence(1, "A", "BAR", "01/02/2020", 1, file="F_202104.csv"),
          licence(1, "A", "BAR", "01/02/2020", 2, file="F_202104.csv")]
    f2 = [licence(1, "A", "BAR", "5/3/2021", 1, file="F_202204.csv"),
          licence(None, None, None, "", 2, file="F_202204.csv")]
    _write_landing(spark, landing, "f1", f1, schemas.LICENCIAS)
    licence_ingest.ingest_licence_files(spark, f"{landing}/*", root)
    _write_landing(spark, landing, "f2", f2, schemas.LICENCIAS)
    out = licence_ingest.ingest_licence_files(spark, f"{landing}/*", root)
    got = sorted(((r["source_file"], r["id_local"], r["source_line"], r["Fecha_Dec_Lic"]) for r in out.collect()),
                 key=str)
    assert got == sorted([("F_202104.csv", 1, 1, dt.date(2020, 2, 1)),
                          ("F_202204.csv", 1, 1, dt.date(2021, 3, 5)),
                          ("F_202204.csv", None, 2, None)], key=str)


def test_line_positions_exact_across_splits(spark, scratch):
    folder = f"{scratch}/big"
    os.makedirs(folder)
    for name, n in (("A_1.csv", 3000), ("B_1.csv", 1200)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("k;v\n")
            for i in range(1, n + 1):
                fh.write(f"{i};{'x' * (i % 7)}\n")
    schema = schemas._flat("k BIGINT, v STRING, source_file STRING, source_line BIGINT")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_delimited(spark, folder, schema)
        assert df.rdd.getNumPartitions() >= 1
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 4200
    assert all(r["k"] == r["source_line"] for r in rows)


@pytest.mark.parametrize("layout", ["file", "folder", "empty"])
def test_streams_read_the_table_in_any_layout(spark, data_root, scratch, layout):
    small = f"{data_root}/sf0.001"
    source = small
    if layout != "file":
        source = f"{scratch}/tables"
        for table in ("terrazas", "licencias"):
            lines = spark.read.parquet(f"{small}/{table}.parquet")
            lines = lines.where("source_line < 0") if layout == "empty" else lines.repartition(3)
            lines.write.parquet(f"{source}/{table}.parquet")
    got = area_stream.neighbourhood_area_stream(spark, source)
    want = terraces.neighbourhood_area_report(spark, source)
    assert {r[0]: round(r[1], 6) for r in got.collect()} == {r[0]: round(r[1], 6) for r in want.collect()}
    versions = licence_ingest.licence_file_stream_ingest(spark, source)
    raw = spark.read.parquet(f"{source}/licencias.parquet")
    keys = nullify_tokens(raw).select("source_file", "id_local", "ref_licencia", "rotulo").distinct()
    assert versions.count() == keys.count()
    assert (got.count() > 0) == (layout != "empty")


def test_bad_area_fails_without_a_neighbourhood(spark):
    lines = spark.createDataFrame([terrace(1, 10, "SOL", "4", 1), terrace(2, 10, None, "doce", 2)], schemas.TERRAZAS)
    with pytest.raises(Exception, match="Superficie_ES"):
        terraces.area_report(lines).collect()
    with pytest.raises(Exception, match="Superficie_ES"):
        area_stream.running_area(lines).collect()


def test_sparse_columns_go_table_by_table(spark, data_root):
    source = f"{data_root}/odd"
    got = audits.tables_without_sparse_columns(spark, source)
    total = 0
    for table in ("terrazas", "locales", "licencias", "books"):
        raw = spark.read.parquet(f"{source}/{table}.parquet")
        total += raw.count()
        lines = raw if table == "books" else nullify_tokens(raw)
        filled = lines.select([F.count(c).alias(c) for c in lines.columns]).first().asDict()
        kept = [c for c in raw.columns if c.startswith("source_") or 2 * filled[c] >= raw.count()]
        own = got.join(raw.select("source_file", "source_line"), ["source_file", "source_line"], "left_semi")
        assert own.select(kept).exceptAll(raw.select(kept)).count() == 0
        rest = [c for c in got.columns if c not in kept]
        assert set(own.select([F.count(c) for c in rest]).first()) <= {0}
    assert got.count() == total
