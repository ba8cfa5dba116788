"""The star load on the small star: counts, repeat loads, restarts, integrity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicstar.plans import integration, star, terraces
from civicstar.sources.warehouse import Warehouse
from tests.fixtures import licence, small_run, small_star, terrace, write_tables


def _table_rows(wh: Warehouse, table: str):
    return sorted(map(tuple, wh.read(table).collect()), key=str)


def _by_member(wh: Warehouse):
    """Dimensions as member sets and fact rows with ids replaced by members."""
    ids = {}
    out = {}
    for spec in star.DIMENSIONS:
        rows = wh.read(spec.table).collect()
        members = [tuple(r[k] for k in spec.keys) for r in rows]
        assert len(members) == len(set(members)), spec.table
        if spec.id_col:
            ids[spec.id_col] = {r[spec.id_col]: tuple(r[k] for k in spec.keys) for r in rows}
        out[spec.table] = sorted(members, key=str)
    fact = []
    for r in star.fact_of(wh).collect():
        d = r.asDict()
        for id_col, mapping in ids.items():
            d[id_col] = mapping[d[id_col]]
        fact.append(tuple(sorted(d.items(), key=str)))
    out["fact"] = sorted(fact, key=str)
    return out


def test_small_star_counts(spark, scratch):
    src = small_star(spark, f"{scratch}/src")
    integrated = star.integrated_batch(spark, src)
    assert integrated.pairs().count() == 5
    wh = Warehouse(spark, f"{scratch}/wh")
    loaded = star.load_star(integrated, wh, "202104").rows_loaded
    assert loaded == {"Dim_Fecha": 2, "Dim_Licencia": 3, "Dim_Ubicacion": 2, "Dim_Terraza": 3,
                      "Dim_Local": 2, "Fact_Licencias_Terrazas": 5}
    fact = star.fact_of(wh)
    assert fact.where(F.col("id_fecha").isNull() | F.col("id_licencia").isNull()).count() == 0
    assert fact.agg(F.sum("superficie_to")).first()[0] == pytest.approx(72.5)
    report = {r[0]: r[1] for r in terraces.neighbourhood_area_report(spark, src).collect()}
    assert report == {"SOL": 29.0, "GOYA": 14.5}


def test_repeat_load_changes_nothing(spark, scratch):
    src = small_star(spark, f"{scratch}/src")
    wh = Warehouse(spark, f"{scratch}/wh")
    integrated = star.integrated_batch(spark, src)
    star.load_star(integrated, wh, "202104")
    before = {t: _table_rows(wh, t) for t in star.LOAD_ORDER}
    again = star.load_star(integrated, wh, "202104").rows_loaded
    assert all(again[t] == 0 for t in star.LOAD_ORDER[:-1])
    assert {t: _table_rows(wh, t) for t in star.LOAD_ORDER} == before


@pytest.mark.parametrize("stop_after", ["Dim_Fecha", "Dim_Ubicacion", "Dim_Local", "Fact_Licencias_Terrazas"])
def test_restart_ends_as_one_clean_run(spark, scratch, stop_after):
    src = small_star(spark, f"{scratch}/src")
    integrated = star.integrated_batch(spark, src)
    clean = Warehouse(spark, f"{scratch}/clean")
    star.load_star(integrated, clean, "202104")
    wh = Warehouse(spark, f"{scratch}/restarted")
    with pytest.raises(star.LoadInterrupted):
        star.load_star(integrated, wh, "202104", stop_after=stop_after)
    star.load_star(integrated, wh, "202104")
    assert _by_member(wh) == _by_member(clean)


def test_stored_members_keep_their_ids(spark, scratch):
    src = small_star(spark, f"{scratch}/src")
    wh = Warehouse(spark, f"{scratch}/wh")
    stored = spark.createDataFrame([(4, "a", "licencia de actividad", "concedida"),
                                    (9, "a", "licencia de actividad", "concedida"),
                                    (12, "zz", "x", "y")], wh.schema("Dim_Licencia"))
    wh.seed("Dim_Licencia", stored)
    star.load_star(star.integrated_batch(spark, src), wh, "202104")
    dim = {(r[1], r[2], r[3]): r[0] for r in wh.read("Dim_Licencia").collect() if r[0] not in (9,)}
    assert dim[("a", "licencia de actividad", "concedida")] == 4
    new_ids = sorted(v for k, v in dim.items() if k[0] in ("b", "c"))
    assert len(new_ids) == 2 and min(new_ids) > 12
    fact_ids = {r[0] for r in star.fact_of(wh).select("id_licencia").collect()}
    assert 4 in fact_ids and 9 not in fact_ids


def test_fact_waits_for_stored_members(spark, scratch):
    batch = star.integrated_batch(spark, small_star(spark, f"{scratch}/src"))
    wh = Warehouse(spark, f"{scratch}/wh")
    surrogates = ("Dim_Fecha", "Dim_Licencia", "Dim_Ubicacion")
    star.load_star(batch, wh, "202104", tables=surrogates)
    lacking = wh.read("Dim_Licencia").where("ref_licencia <> 'b'")
    partial = Warehouse(spark, f"{scratch}/partial")
    for table in surrogates:
        partial.seed(table, lacking if table == "Dim_Licencia" else wh.read(table))
    assert star.orphans(batch, partial.read("Dim_Fecha"), partial.read("Dim_Licencia")).count() == 1
    with pytest.raises(star.IntegrityError, match="2 fact rows"):
        star.load_star(batch, partial, "202104", tables=("Fact_Licencias_Terrazas",))
    assert not partial.exists("Fact_Licencias_Terrazas")
    star.load_star(batch, wh, "202104", tables=("Fact_Licencias_Terrazas",))
    assert star.fact_of(wh).count() == 5


def test_bad_area_without_a_licence_writes_nothing(spark, scratch):
    src = write_tables(spark, f"{scratch}/src",
                       terrazas=[terrace(1, 10, "SOL", "12,5", 1), terrace(2, 99, "SOL", "doce", 2)],
                       licencias=[licence(10, "A", "BAR", "01/02/2020", 1)])
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(Exception, match="unparseable number"):
        star.load_star(star.integrated_batch(spark, src), wh, "202104")
    assert not any(wh.exists(t) for t in star.LOAD_ORDER)


def test_load_leaves_no_frozen_copies(spark, scratch):
    from civicstar.session import work_path
    from civicstar.sources.warehouse import list_folders

    def frozen():
        work = work_path(spark, "any").rsplit("/", 1)[0]
        return {f for f in list_folders(spark, work) if f.startswith("frozen-")}

    before = frozen()
    batch = star.integrated_batch(spark, small_star(spark, f"{scratch}/src"))
    star.load_star(batch, Warehouse(spark, f"{scratch}/wh"), "202104")
    assert frozen() == before


def test_bad_area_writes_nothing(spark, scratch):
    src = write_tables(spark, f"{scratch}/src",
                       terrazas=[terrace(1, 10, "SOL", "12,5", 1), terrace(2, 10, "SOL", "doce", 2)],
                       licencias=[licence(10, "A", "BAR", "01/02/2020", 1)])
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(Exception, match="unparseable number"):
        star.load_star(star.integrated_batch(spark, src), wh, "202104")
    assert not any(wh.exists(t) for t in star.LOAD_ORDER)


def test_orphans_against_stored_dimensions(spark, scratch):
    src = small_star(spark, f"{scratch}/src")
    integrated = star.integrated_batch(spark, src)
    fechas = spark.createDataFrame([(1, 1, 2, 2020, __import__("datetime").date(2020, 2, 1))],
                                   "id_fecha long, dia int, mes int, anio int, fecha date")
    lic = spark.createDataFrame([(1, "a", "licencia de actividad", "concedida")],
                                "id_licencia long, ref_licencia string, desc_tipo_licencia string, "
                                "desc_tipo_situacion_licencia string")
    got = {(r[0], r[1]): r[2] for r in star.orphans(integrated, fechas, lic).collect()}
    assert got == {("Dim_Fecha", "2019-04-03"): 1,
                   ("Dim_Licencia", "b|licencia de actividad|concedida"): 2,
                   ("Dim_Licencia", "c|licencia de actividad|concedida"): 1}


def test_integrated_columns_and_cleaning(spark, scratch):
    src = small_star(spark, f"{scratch}/src")
    rows = integration.licences_terraces_integrated(spark, src)
    assert "rotulo_x" in rows.columns and "rotulo_y" in rows.columns and "id_local" in rows.columns
    values = {r["desc_vial_edificio_x"] for r in rows.collect()}
    assert values == {"calle mayor"}


def test_command_line_loads_and_reloads(spark, scratch, capsys):
    from civicstar.__main__ import main

    src = small_run(spark, f"{scratch}/src")
    assert main(["--source", src, "--warehouse", f"{scratch}/wh"]) == 0
    first = capsys.readouterr().out
    assert "rows_loaded\tFact_Licencias_Terrazas\t5" in first
    assert main(["--source", src, "--warehouse", f"{scratch}/wh"]) == 0
    again = capsys.readouterr().out
    assert "rows_loaded\tDim_Licencia\t0" in again and "rows_loaded\tFact_Licencias_Terrazas\t5" in again
    wh = Warehouse(spark, f"{scratch}/wh")
    assert star.fact_of(wh).count() == 5


def test_date_extension_keeps_stored_rows_and_is_idempotent(spark):
    import datetime as dt

    from civicstar.plans.licences import extend_date_dimension

    d = dt.date
    stored = spark.createDataFrame(
        [(4, 1, 2, 2020, d(2020, 2, 1)), (9, 1, 2, 2020, d(2020, 2, 1)), (12, 3, 4, 2019, d(2019, 4, 3))],
        "id_fecha long, dia int, mes int, anio int, fecha date")
    dates = spark.createDataFrame([(d(2020, 2, 1),), (d(2021, 5, 5),), (None,), (d(2021, 5, 5),), (d(2018, 1, 1),)],
                                  "fecha date")
    once = extend_date_dimension(stored, dates)
    rows = sorted(map(tuple, once.collect()))
    assert rows[:3] == [(4, 1, 2, 2020, d(2020, 2, 1)), (9, 1, 2, 2020, d(2020, 2, 1)), (12, 3, 4, 2019, d(2019, 4, 3))]
    added = rows[3:]
    assert sorted(r[4] for r in added) == [d(2018, 1, 1), d(2021, 5, 5)]
    assert all(r[0] > 12 for r in added) and len({r[0] for r in added}) == 2
    assert (5, 5, 2021) in {(r[1], r[2], r[3]) for r in added}
    twice = extend_date_dimension(once, dates)
    assert sorted(map(tuple, twice.collect())) == rows


def test_full_run_loads_nothing_when_a_job_fails(spark, scratch):
    from civicstar.plans.full_run import run_batch
    from tests.fixtures import book, premises

    # One licence line carries a date that is not a calendar day.
    src = write_tables(
        spark, f"{scratch}/src",
        terrazas=[terrace(1, 10, "SOL", "10,5", 1)],
        licencias=[licence(10, "A", "BAR", "31/02/2020", 1)],
        locales=[premises(10, "Abierto", 1)],
        books=[book(1, "Title", 10)],
    )
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(Exception, match="unparseable date"):
        run_batch(spark, src, wh).collect()
    assert not any(wh.exists(t) for t in star.LOAD_ORDER)


def test_one_unresolved_row_keeps_its_batch_out(spark, scratch):
    old, new = "Licencias_Locales_202104.csv", "Licencias_Locales_202204.csv"
    terraces_ = [terrace(1, 10, "SOL", "10,5", 1), terrace(2, 10, "SOL", "4", 2)]
    known = [licence(10, "A", "BAR", "01/02/2020", 1), licence(10, "B", "BAR", None, 2)]
    same = [licence(10, "A", "BAR", "01/02/2020", 1, file=new)]
    for name, later, counts in (
        ("clean", same, ("202204", 2, 0, 0, 0, 2)),
        ("date", [*same, licence(10, "B", "BAR", "09/09/2021", 2, file=new)], ("202204", 4, 2, 0, 0, 0)),
        ("licence", [*same, licence(10, "C", "BAR", None, 2, file=new)], ("202204", 4, 0, 0, 2, 0)),
        ("alone", [licence(11, "C", "BAR", "01/02/2020", 2, file=new)], ("202204", 0, 0, 0, 0, 0)),
    ):
        source = write_tables(spark, f"{scratch}/{name}", terrazas=terraces_, licencias=known + later)
        got = sorted(map(tuple, star.checked_fact_load(spark, source).collect()))
        assert got == [(star.batch_of(old), 4, 0, 0, 0, 4), counts], name


def test_stored_locations_are_reused(spark, data_root):
    source = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{source}/stored_dim_ubicacion.parquet")
    got = star.location_repeat_load(spark, source).cache()
    kept = got.select(stored.columns)
    assert stored.exceptAll(kept).count() == 0
    assert got.agg(F.sum("fact_rows")).first()[0] == star.integrated_batch(spark, source).pairs().count()
    highest = stored.agg(F.max("id_ubicacion")).first()[0]
    added = got.where(F.col("id_ubicacion") > highest)
    assert added.count() == got.count() - stored.count() == added.select("id_ubicacion").distinct().count()
    values = [c for c in stored.columns if c != "id_ubicacion"]
    assert added.select(values).intersect(stored.select(values)).count() == 0 and added.where("fact_rows = 0").count() == 0
    # Only the lowest id of a location stored twice is used.
    used = got.where("fact_rows > 0")
    assert used.count() == used.select(values).distinct().count() > added.count()


def test_repeated_members_are_merged(spark, scratch):
    source, target = Warehouse(spark, f"{scratch}/wh"), Warehouse(spark, f"{scratch}/repaired")
    star.load_star(star.integrated_batch(spark, small_star(spark, f"{scratch}/src")), source, "202104")
    dates = source.read("Dim_Fecha")
    source.append("Dim_Fecha", dates.withColumn("id_fecha", F.col("id_fecha") + 100))
    rows = source.read("Fact_Licencias_Terrazas").withColumn("id_fecha", F.col("id_fecha") + 100)
    source.replace_batch(rows, "202204")
    got = [tuple(r) for r in star.merge_duplicate_members(source, target).where("dimension = 'Dim_Fecha'").collect()]
    assert len(got) == 4 and sum(r[4] for r in got) == 10
    for _, number, kept, before, after in got:
        assert kept == number % 100 and after == (2 * before if number < 100 else 0)
    assert _table_rows(target, "Dim_Fecha") == sorted(map(tuple, dates.collect()), key=str)
    assert {r[0] for r in target.read("Fact_Licencias_Terrazas").select("batch_id").collect()} == {"202104", "202204"}
