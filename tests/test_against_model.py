"""Jobs whose columns depend on the data, against the pandas model."""

from __future__ import annotations

import pytest

from civicstar.plans import catalogue, integration, licences, star, terraces
from tests import pandas_model as M
from tests.helpers import rows_of

FOLDERS = ["sf0.01", "odd"]


def _same(spark_df, pdf):
    got = spark_df.toPandas()
    assert list(got.columns) == list(pdf.columns)
    a, b = rows_of(got, got.columns), rows_of(pdf, got.columns)
    assert len(a) == len(b)
    assert a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_terraces_normalised(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _same(terraces.terraces_normalised(spark, path), M.terraces_normalised(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_licences_deduplicated(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _same(licences.licences_deduplicated(spark, path), M.licences_deduplicated(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_integrated(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _same(integration.licences_terraces_integrated(spark, path), M.integrated(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_cleaning(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _same(catalogue.catalogue_cleaning(spark, path), M.catalogue_cleaning(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dimensions_and_fact(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    m = M.integrated(path)
    dims = {
        "Dim_Fecha": m[["Fecha_Dec_Lic"]],
        "Dim_Licencia": m[["ref_licencia", "desc_tipo_licencia", "desc_tipo_situacion_licencia"]],
        "Dim_Ubicacion": m[["desc_distrito_local_x", "desc_barrio_local_x", "desc_vial_edificio_x",
                            "num_edificio_x", "Cod_Postal", "coordenada_x_local_x", "coordenada_y_local_x"]],
        "Dim_Terraza": m[["id_terraza", "DESC_NOMBRE", "desc_situacion_terraza", "desc_periodo_terraza",
                          "desc_ubicacion_terraza"]],
        "Dim_Local": m[["id_local", "rotulo_y", "desc_situacion_local_x"]],
    }
    jobs = {"Dim_Fecha": star.dim_fecha_build, "Dim_Licencia": star.dim_licencia_build,
            "Dim_Ubicacion": star.dim_ubicacion_build, "Dim_Terraza": star.dim_terraza_build,
            "Dim_Local": star.dim_local_build}
    for table, expected in dims.items():
        spec = star.SPECS[table]
        got = jobs[table](spark, path).toPandas()
        exp = expected.copy()
        exp.columns = spec.keys
        assert rows_of(got, spec.keys) == rows_of(exp.drop_duplicates(), spec.keys), table
        if spec.id_col:
            assert got[spec.id_col].is_unique
    fact = star.licence_terrace_star_load(spark, path).toPandas()
    assert len(fact) == len(m)
    assert fact[["id_fecha", "id_ubicacion", "id_licencia"]].notna().all().all()
    assert rows_of(fact, ["id_local", "id_terraza", "superficie_es", "superficie_to", "mesas", "sillas"]) == \
        rows_of(m.rename(columns={"Superficie_ES": "superficie_es", "Superficie_TO": "superficie_to",
                                  "mesas_es": "mesas", "sillas_es": "sillas"}),
                ["id_local", "id_terraza", "superficie_es", "superficie_to", "mesas", "sillas"])


def _log_copy(df):
    df = df.copy()
    texts = set(M.text_columns(df))
    for c in df.columns:
        if c in ("source_line", "source_file") or c in texts or df[c].dtype == object and c != "Fecha_Dec_Lic" \
                and not all(isinstance(v, (int, float)) or v is None for v in df[c]):
            continue
        if c == "Fecha_Dec_Lic":
            continue
        df[c] = df[c].map(lambda v: M.log_scale(None if v is None or v != v else v))
    return df


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_and_consolidations(spark, data_root, folder):
    from civicstar.plans import audits, snapshots

    path = f"{data_root}/{folder}"
    expected_profile, expected_audit = [], []
    for table, file_name, tok in (("terrazas", "Terrazas_202104.csv", True), ("locales", "Locales_202104.csv", True),
                                  ("licencias", "Licencias_Locales_202104.csv", True), ("books", "books.json", False)):
        df = M.read(path, table).query("source_file == @file_name")
        df = M.tokens(df) if tok else df
        n = len(df)
        dropped = 0
        for c in df.columns:
            if c in M.SOURCE:
                continue
            nn = int(df[c].notna().sum())
            expected_profile.append((file_name, c, nn, n, nn * 2 >= n))
            dropped += nn * 2 < n
        expected_audit.append((file_name, n, dropped, dropped * n))
    got = sorted(map(tuple, audits.column_null_profile(spark, path).collect()))
    assert got == sorted(expected_profile)
    assert sorted(map(tuple, audits.dataset_pruning_audit(spark, path).collect())) == sorted(expected_audit)
    for table, prefix, job, tok in (
        ("licencias", "Licencias_Locales", snapshots.licence_snapshot_consolidation, True),
        ("locales", "Locales", snapshots.premises_snapshot_consolidation, True),
        ("terrazas", "Terrazas", snapshots.terrace_snapshot_consolidation, True),
    ):
        df = M.read(path, table)
        df = M.tokens(df[df.source_file.str.startswith(prefix)]) if tok else df
        exp = df.drop(columns=M.SOURCE).drop_duplicates()
        _same(job(spark, path), exp)
    got_books = sorted(json_key(r.asDict(recursive=True))
                       for r in snapshots.catalogue_snapshot_consolidation(spark, path).collect())
    raw = M.read(path, "books").drop(columns=M.SOURCE)
    want_books = sorted({json_key({c: M._plain(v) for c, v in row.items()}) for row in raw.to_dict("records")})
    assert got_books == want_books


def _scalar(v):
    if isinstance(v, dict):
        return {k: _scalar(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_scalar(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        v = v.item()
    if isinstance(v, float):
        return None if v != v else (int(v) if v.is_integer() else v)
    return v


def json_key(v):
    import json
    return json.dumps(_scalar(M._plain(v)), sort_keys=True, default=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_licences_and_stream_ingest(spark, data_root, folder):
    from civicstar.plans import current
    from civicstar.streaming import licence_ingest

    path = f"{data_root}/{folder}"
    lic = M.coords(M.tokens(M.read(path, "licencias")).copy())
    lic["Fecha_Dec_Lic"] = lic["Fecha_Dec_Lic"].map(M.day_first)
    firsts = lic.sort_values("source_line").drop_duplicates(subset=["source_file"] + M.KEY, keep="first")
    _same(licence_ingest.licence_file_stream_ingest(spark, path), firsts[list(lic.columns)])
    order = firsts.assign(_m=firsts.source_file.str.extract(r"_(\d{6})\.")[0])
    latest = order.sort_values("_m").drop_duplicates(subset=M.KEY, keep="last").drop(columns=["_m"])
    _same(current.current_licences_upsert(spark, path), latest[list(lic.columns)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphans_years_and_sign_conflicts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    m = M.integrated(path)
    fechas = set(M.read(path, "stored_dim_fecha")["fecha"].map(lambda d: d.isoformat()))
    lic = M.read(path, "stored_dim_licencia")
    triples = set(zip(lic.ref_licencia, lic.desc_tipo_licencia, lic.desc_tipo_situacion_licencia))
    exp = {}
    for f, r, t, s in zip(m.Fecha_Dec_Lic, m.ref_licencia, m.desc_tipo_licencia, m.desc_tipo_situacion_licencia):
        fk = "null" if f is None else f.isoformat()
        if fk == "null" or fk not in fechas:
            exp[("Dim_Fecha", fk)] = exp.get(("Dim_Fecha", fk), 0) + 1
        if (r, t, s) not in triples:
            k = ("Dim_Licencia", f"{r}|{t}|{s}")
            exp[k] = exp.get(k, 0) + 1
    got = {(r[0], r[1]): r[2] for r in star.fact_orphan_check(spark, path).collect()}
    assert got == exp
    years = {}
    for f, a in zip(m.Fecha_Dec_Lic, m.Superficie_ES):
        y = None if f is None else f.year
        n, s = years.get(y, (0, 0.0))
        years[y] = (n + 1, s + (0.0 if a is None or a != a else a))
    got_years = {r[0]: (r[1], round(r[2], 6)) for r in star.star_area_by_year(spark, path).collect()}
    assert got_years == {y: (n, round(s, 6)) for y, (n, s) in years.items()}
    dl = m[["id_local", "rotulo_y", "desc_situacion_local_x"]].drop_duplicates()
    grp = dl.groupby("id_local", dropna=False)
    exp_c = {k: (len(g), g.rotulo_y.nunique(), g.desc_situacion_local_x.nunique()) for k, g in grp if len(g) > 1}
    exp_c = {(None if k != k else int(k)): v for k, v in exp_c.items()}
    got_c = {r[0]: (r[1], r[2], r[3]) for r in star.premises_sign_conflicts(spark, path).collect()}
    assert got_c == exp_c
    districts = {}
    for dist, t, a in zip(m.desc_distrito_local_x, m.id_terraza, m.Superficie_ES):
        n, ts, s = districts.get(dist, (0, set(), 0.0))
        ts.add(t)
        districts[dist] = (n + 1, ts, s + (0.0 if a is None or a != a else a))
    got_d = {r[0]: (r[1], r[2], round(r[3], 6)) for r in star.star_area_by_district(spark, path).collect()}
    assert got_d == {k: (n, len(ts), round(s, 6)) for k, (n, ts, s) in districts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_warehouse_append_and_repeat_load(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    stored = M.read(path, "stored_dim_licencia")
    stored_rows = set(map(tuple, stored.itertuples(index=False)))
    m = M.integrated(path)
    built = set(zip(m.ref_licencia, m.desc_tipo_licencia, m.desc_tipo_situacion_licencia))
    known = {r[1:] for r in stored_rows}
    got = star.warehouse_append(spark, path).toPandas()
    rows = set(map(tuple, got.itertuples(index=False)))
    assert stored_rows <= rows
    added = rows - stored_rows
    assert {r[1:] for r in added} == built - known
    assert len(added) == len(built - known)
    assert min((r[0] for r in added), default=stored.id_licencia.max() + 1) > stored.id_licencia.max()
    fact = star.star_repeat_load(spark, path).toPandas()
    assert len(fact) == len(m) and fact.id_licencia.notna().all()
