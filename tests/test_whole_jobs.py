"""Contents of exports, of the two-snapshot star and of the full run's log,
against the pandas model, and a load whose last write fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicstar.plans import catalogue, full_run, licences, star
from civicstar.sources.warehouse import Warehouse
from tests import pandas_model as M
from tests.fixtures import small_star
from tests.helpers import rows_of

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_exports_hold_the_exported_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    for job, want in (
        (licences.licences_csv_export, M.licences_deduplicated(path).drop(columns=M.SOURCE)),
        (catalogue.catalogue_csv_export, M.catalogue_cleaning(path)),
    ):
        got = job(spark, path).toPandas()
        assert list(got.columns) == list(want.columns) and len(got)
        assert rows_of(got, got.columns) == rows_of(want, want.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_two_snapshots_share_their_licence_members(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    names = ["ref_licencia", "desc_tipo_licencia", "desc_tipo_situacion_licencia"]
    premises = set(M.terraces_normalised(path)["id_local"].fillna(-1))
    members = []
    for month in (202104, 202204):
        kept = M.licences_deduplicated(path, f"Licencias_Locales_{month}.csv")
        kept = kept[kept["id_local"].fillna(-1).isin(premises)]
        members.append({tuple(map(M.clean, row)) for row in kept[names].itertuples(index=False)})
    got = {r["id_licencia"]: tuple(r[c] for c in names) for r in star.snapshot_star_update(spark, path).collect()}
    assert sorted(got.values()) == sorted(members[0] | members[1])
    # The first snapshot's members come first, so the second changed none of their ids.
    assert {got[i] for i in sorted(got)[: len(members[0])]} == members[0]


def test_full_run_logs_what_it_prunes_and_reads(spark, data_root):
    path = f"{data_root}/odd"
    log = {(r["item"], r["subject"]): r["value"] for r in full_run.etl_full_run(spark, path).collect()}
    files = {
        "terrazas": "Terrazas_202104.csv", "locales": "Locales_202104.csv",
        "licencias": "Licencias_Locales_202104.csv", "books": "books.json",
    }
    for table, name in files.items():
        lines = M.read(path, table).query("source_file == @name")
        typed = lines if table == "books" else M.tokens(lines)
        dropped = len(lines.columns) - len(M.prune(typed).columns)
        assert log["lines_read", name] == len(lines)
        assert (log["columns_dropped", name], log["cells_dropped", name]) == (dropped, dropped * len(lines))


class FailingFact(Warehouse):
    """A warehouse whose fact write fails in one of its tasks."""

    def replace_batch(self, df, batch_id, table=star.FACT_TABLE):
        bad = F.when(F.col("id_terraza") == 3, F.raise_error(F.lit("disk lost")).cast("long")).otherwise(F.col("mesas"))
        super().replace_batch(df.repartition(4, "id_terraza").withColumn("mesas", bad), batch_id, table)


def test_a_failed_fact_write_keeps_the_rows_of_before(spark, scratch):
    source = small_star(spark, f"{scratch}/source")
    batch = star.integrated_batch(spark, source)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    with pytest.raises(Exception, match="disk lost"):
        star.load_star(batch, FailingFact(spark, warehouse.root), "202104")
    assert star.fact_of(warehouse).count() == 0
    star.load_star(batch, warehouse, "202104")
    before = sorted(star.fact_of(warehouse).collect(), key=str)
    with pytest.raises(Exception, match="disk lost"):
        star.load_star(batch, FailingFact(spark, warehouse.root), "202104")
    assert len(before) == 5 and sorted(star.fact_of(warehouse).collect(), key=str) == before
