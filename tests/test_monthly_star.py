"""The star kept current by files that land in any order."""

from __future__ import annotations

from civicstar.plans import star
from civicstar.sources import schemas
from civicstar.streaming.monthly_star import MonthlyStar, complete_months, monthly_star_stream
from tests.fixtures import licence, terrace, write_tables

IDS = ("id_fecha", "id_ubicacion", "id_licencia")


def files(month, area="4"):
    """The lines of a month's terrace and licence files."""
    return {
        "terraces": [terrace(i, 10 * i, "SOL", area, i, source_file=f"Terrazas_{month}.csv") for i in (1, 2)],
        "licences": [
            licence(10, "A", "BAR", "01/02/2020", 1, file=f"Licencias_Locales_{month}.csv"),
            licence(20, f"of {month}", "BAR", None, 2, file=f"Licencias_Locales_{month}.csv"),
        ],
    }


def land(spark, folder, family, month, **changes):
    schema = schemas.TERRAZAS if family == "terraces" else schemas.LICENCIAS
    rows = spark.createDataFrame(files(month, **changes)[family], schema)
    rows.coalesce(1).write.parquet(f"{folder}/{family}/{month}")


def without_ids(rows):
    return sorted((tuple(v for k, v in r.asDict().items() if k not in IDS) for r in rows), key=str)


def test_months_load_once_both_files_are_there(spark, scratch):
    current = MonthlyStar(spark, f"{scratch}/star")

    def update(*landed, **changes):
        for family, month in landed:
            land(spark, scratch, family, month, **changes)
        return current.update(f"{scratch}/terraces/*", f"{scratch}/licences/*")

    assert update(("terraces", 202204), ("licences", 202110)) == []
    assert current.rows().count() == 0
    assert update(("licences", 202204)) == ["202204"]
    first = current.rows().collect()
    assert [(r.batch, r.ref_licencia, r.desc_barrio, r.superficie_to) for r in sorted(first, key=lambda r: r.id_terraza)] == [
        (202204, "a", "sol", 8.0), (202204, "of 202204", "sol", 8.0)
    ]
    # A deliberately unreadable area keeps its month out, and only that one.
    assert update(("terraces", 202110), area="four") == []
    assert update(("terraces", 202104), ("licences", 202104)) == ["202104"]
    assert update() == []
    rows = current.rows().collect()
    assert {r for r in rows if r.batch == 202204} == set(first) and len(rows) == 4
    shared = [r for r in rows if r.ref_licencia == "a"]
    assert len(shared) == 2 and len({tuple(r[c] for c in IDS) for r in shared}) == 1
    # A new star that finds all files at once holds the same rows.
    again = MonthlyStar(spark, f"{scratch}/again")
    assert again.update(f"{scratch}/terraces/*", f"{scratch}/licences/*") == ["202104", "202204"]
    assert without_ids(again.rows().collect()) == without_ids(rows)


def test_a_streamed_month_equals_its_star_load(spark, data_root):
    source = f"{data_root}/sf0.001"
    got = monthly_star_stream(spark, source)
    assert {r.batch for r in got.select("batch").distinct().collect()} == {202104, 202204}
    measures = [c for c in star.FACT_COLUMNS if c not in IDS]
    streamed = got.where("batch = 202104").select(measures)
    loaded = star.licence_terrace_star_load(spark, source).select(measures)
    assert loaded.count() and loaded.exceptAll(streamed).isEmpty() and streamed.exceptAll(loaded).isEmpty()


def test_empty_tables_give_an_empty_star(spark, scratch):
    source = write_tables(spark, scratch, terrazas=[], terrazas_202204=[], licencias=[])
    assert monthly_star_stream(spark, source).count() == 0


def most_shuffled(plan):
    """The most rows that one shuffle of an executed plan wrote."""
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    own = written.get().value() if written.isDefined() else 0
    return max([own, *(most_shuffled(children.apply(k)) for k in range(children.size()))])


def test_lines_are_not_gathered_by_month(spark):
    months = spark.range(10_000).selectExpr("if(id % 100 = 0, '', cast(202101 + id % 3 as string)) AS month")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = complete_months(months, months.where("month != '202102'"))
        assert {r.month for r in found.collect()} == {"202101", "202103"}
        # Each task sends a row per month and family at most.
        assert most_shuffled(found._jdf.queryExecution().executedPlan()) <= 100
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
