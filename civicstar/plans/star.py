"""The terrace-licence star schema: dimensions, fact, and repeatable loads.

A load runs in two phases.  First everything is computed and frozen to the
shared checkpoint folder: the terraces and the licences, each dimension's new
members (with ids above the stored ones) and the fact rows with their resolved
ids.  Freezing evaluates every strict parse, so a bad area or date fails the job
before anything is written; then every fact row must resolve all three
surrogate ids.  Only then are the new members appended (dimensions first) and
the fact written as its batch, replacing that batch's earlier rows.  The frozen
copies are deleted when the load ends.

A terrace repeats once per licence of its premises, so that join comes last:
members are taken from terraces and licences that have a partner, ids are
attached to each side, and only the fact's own columns are multiplied.

Re-running a load, or restarting one that stopped between or during writes,
finds the members already stored and appends only the missing ones, and the
fact batch is overwritten, so the warehouse ends as after one clean run.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.functions.dates import date_parts
from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.operators.dimensions import assign_ids, members, missing_members, new_members, resolve
from civicstar.operators.joins import join_with_suffixes
from civicstar.operators.quality import drop_sparse_columns
from civicstar.plans.common import LICENCIAS_2022_FILE, LICENCIAS_FILE
from civicstar.plans.integration import cleaned_sides
from civicstar.plans.licences import LICENCE_MEMBER, deduplicate_licences, kept_licences, type_licences
from civicstar.plans.terraces import normalise_terraces, terraces_normalised
from civicstar.session import freeze, frozen_until_done, work_path
from civicstar.sources.readers import read_extract
from civicstar.sources.warehouse import BATCH_COLUMN, FACT_TABLE, Warehouse

log = logging.getLogger(__name__)

PREMISES = "id_local"  # the join key of terraces and licences

# Stored members held under several ids, with the lowest id.
STORED_DUPLICATE_MEMBERS_SQL = """
SELECT 'Dim_Fecha' AS dimension, strftime(fecha, '%Y-%m-%d') AS member, count(*) AS ids, min(id_fecha) AS kept_id
FROM stored_dim_fecha GROUP BY fecha HAVING count(*) > 1
UNION ALL
SELECT 'Dim_Licencia', concat_ws('|', ref_licencia, desc_tipo_licencia, desc_tipo_situacion_licencia),
       count(*), min(id_licencia)
FROM stored_dim_licencia GROUP BY ref_licencia, desc_tipo_licencia, desc_tipo_situacion_licencia
HAVING count(*) > 1
"""


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its table, surrogate id (None for a natural key) and the
    integrated column feeding each natural column."""

    table: str
    id_col: str | None
    columns: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return list(self.columns)


# Each natural column lists the integrated columns it may come from: the
# suffixed name when both inputs carry the column, else the plain one.
DIMENSIONS = (
    DimensionSpec("Dim_Fecha", "id_fecha", {"fecha": ("Fecha_Dec_Lic",)}),
    DimensionSpec("Dim_Licencia", "id_licencia", {c: (c,) for c in LICENCE_MEMBER}),
    DimensionSpec("Dim_Ubicacion", "id_ubicacion", {
        "desc_distrito": ("desc_distrito_local_x", "desc_distrito_local"),
        "desc_barrio": ("desc_barrio_local_x", "desc_barrio_local"),
        "desc_vial_edif": ("desc_vial_edificio_x", "desc_vial_edificio"),
        "num_edif": ("num_edificio_x", "num_edificio"),
        "cod_postal": ("Cod_Postal",),
        "coordenadas_x": ("coordenada_x_local_x", "coordenada_x_local"),
        "coordenadas_y": ("coordenada_y_local_x", "coordenada_y_local"),
    }),
    DimensionSpec("Dim_Terraza", None, {
        "id_terraza": ("id_terraza",),
        "desc_nombre": ("DESC_NOMBRE",),
        "desc_situacion_terraza": ("desc_situacion_terraza",),
        "desc_periodo_terraza": ("desc_periodo_terraza",),
        "desc_ubicacion_terraza": ("desc_ubicacion_terraza",),
    }),
    DimensionSpec("Dim_Local", None, {
        "id_local": ("id_local",),
        "rotulo": ("rotulo_y", "rotulo"),
        "desc_situacion_local": ("desc_situacion_local_x", "desc_situacion_local"),
    }),
)
SPECS = {d.table: d for d in DIMENSIONS}

# Fact measures and natural keys: fact column -> integrated column.
FACT_MEASURES = {
    "id_local": "id_local",
    "id_terraza": "id_terraza",
    "superficie_es": "Superficie_ES",
    "superficie_to": "Superficie_TO",
    "mesas": "mesas_es",
    "sillas": "sillas_es",
}
FACT_COLUMNS = ("id_fecha", "id_ubicacion", "id_licencia", "id_local", "id_terraza",
                "superficie_es", "superficie_to", "mesas", "sillas")

LOAD_ORDER = ("Dim_Fecha", "Dim_Licencia", "Dim_Ubicacion", "Dim_Terraza", "Dim_Local", FACT_TABLE)


class LoadInterrupted(RuntimeError):
    """Raised by a load told to stop after a given table (fault injection)."""


class IntegrityError(RuntimeError):
    """Fact rows whose dimension members cannot be resolved."""


@dataclass(frozen=True)
class Batch:
    """Terraces and kept licences of one delivery, cleaned but not yet joined."""

    terraces: DataFrame
    licences: DataFrame

    @property
    def columns(self) -> list[str]:
        """Columns of the integrated rows."""
        return [*self.terraces.columns, *(c for c in self.licences.columns if c != PREMISES)]

    def pairs(self) -> DataFrame:
        """The integrated rows: every terrace with every licence of its premises."""
        return join_with_suffixes(self.terraces, self.licences, [PREMISES], salt_right=True)


def source_map(integrated: Batch, spec: DimensionSpec) -> dict[str, str]:
    """Natural column -> the integrated column that feeds it."""
    out = {}
    for dst, candidates in spec.columns.items():
        found = next((c for c in candidates if c in integrated.columns), None)
        if found is None:
            raise ValueError(f"{spec.table} needs one of {candidates}, missing or too sparse in the input")
        out[dst] = found
    return out


def freeze_matched(batch: Batch) -> Batch:
    """The lines that have a partner on the other side, with the columns a load uses.

    All lines are frozen with a mark and filtered afterwards, so that bad text
    on a line without a partner fails the load too.
    """
    used = {PREMISES, *FACT_MEASURES.values()}
    for spec in DIMENSIONS:
        used.update(source_map(batch, spec).values())

    def marked(rows: DataFrame, others: DataFrame) -> DataFrame:
        rows = rows.select(*[c for c in rows.columns if c in used])
        keys = others.select(F.col(PREMISES).alias("__partner")).distinct().withColumn("__matched", F.lit(True))
        found = rows.join(keys, rows[PREMISES].eqNullSafe(keys["__partner"]), "left").drop("__partner")
        return freeze(found)

    licences = marked(batch.licences, batch.terraces)
    terraces = marked(batch.terraces, licences)
    return Batch(*(df.where("__matched").drop("__matched") for df in (terraces, licences)))


def dimension_candidates(matched: Batch, spec: DimensionSpec) -> DataFrame:
    """Distinct members of a dimension among the integrated rows."""
    sources = source_map(matched, spec)
    for side in (matched.terraces, matched.licences):
        if set(sources.values()) <= set(side.columns):
            return members(side, sources)
    # Fed by both sides: join the distinct values of each premises, not its lines.
    wanted = {PREMISES, *sources.values()}
    sides = [df.select(*[c for c in df.columns if c in wanted]).distinct() for df in (matched.terraces, matched.licences)]
    return members(Batch(*sides).pairs(), sources)


def with_date_parts(df: DataFrame) -> DataFrame:
    parts = date_parts(F.col("fecha"))
    return df.select("id_fecha", parts["dia"].alias("dia"), parts["mes"].alias("mes"),
                     parts["anio"].alias("anio"), "fecha")


def stage_new_members(matched: Batch, warehouse: Warehouse, spec: DimensionSpec) -> DataFrame:
    """A dimension's members not yet stored, with ids above the stored ones, frozen."""
    stored = warehouse.read(spec.table)
    fresh = new_members(dimension_candidates(matched, spec), stored, spec.keys)
    if spec.id_col is not None:
        # dense_ids freezes the numbered members itself.
        fresh = assign_ids(fresh, stored, spec.keys, spec.id_col, key_order=False)
        if spec.table == "Dim_Fecha":
            fresh = with_date_parts(fresh)
        return fresh.select(*[f.name for f in warehouse.tables[spec.table].fields])
    return freeze(fresh.select(*[f.name for f in warehouse.tables[spec.table].fields]))


def fact_rows(matched: Batch, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows: the three surrogate ids resolved null-safely (lowest id per
    member), the natural keys and the measures.  Not deduplicated: a terrace
    repeats once per licence of its premises."""
    terraces, licences, both = matched.terraces, matched.licences, []
    for table in ("Dim_Fecha", "Dim_Ubicacion", "Dim_Licencia"):
        spec = SPECS[table]
        key_map = {src: dst for dst, src in source_map(matched, spec).items()}
        if set(key_map) <= set(terraces.columns):
            terraces = resolve(terraces, dims[table], key_map, spec.id_col)
        elif set(key_map) <= set(licences.columns):
            licences = resolve(licences, dims[table], key_map, spec.id_col)
        else:
            both.append((dims[table], key_map, spec.id_col))
    rows = join_with_suffixes(terraces, licences, [PREMISES], salt_right=True, counted=matched.licences)
    for dim, key_map, id_col in both:
        rows = resolve(rows, dim, key_map, id_col)
    return rows.select(
        "id_fecha", "id_ubicacion", "id_licencia",
        *[F.col(src).alias(dst) for dst, src in FACT_MEASURES.items()],
    )


@dataclass(frozen=True)
class BatchCheck:
    """Joined rows of a batch, and how many of them lack a member of each dimension."""

    joined_rows: int
    no_fecha: int
    no_ubicacion: int
    no_licencia: int

    @property
    def clean(self) -> bool:
        return not (self.no_fecha or self.no_ubicacion or self.no_licencia)


def load_checked_fact(batch: Batch, warehouse: Warehouse, batch_id: str) -> BatchCheck:
    """Load a batch's fact rows against the stored dimensions, which stay as they are.

    The rows are staged and their unresolved members counted.  They are
    published only if there are none; otherwise nothing is written.
    """
    with frozen_until_done(warehouse.spark):
        dims = {t: warehouse.read(t) for t in ("Dim_Fecha", "Dim_Ubicacion", "Dim_Licencia")}
        staged = freeze(fact_rows(freeze_matched(batch), dims))
        missing = [F.count_if(F.col(c).isNull()) for c in ("id_fecha", "id_ubicacion", "id_licencia")]
        check = BatchCheck(*staged.agg(F.count("*"), *missing).first())
        if check.clean:
            warehouse.replace_batch(staged, batch_id)
        else:
            log.warning("batch %s refused: %s", batch_id, check)
    return check


@dataclass
class LoadResult:
    rows_loaded: dict[str, int]


def load_star(batch: Batch, warehouse: Warehouse, batch_id: str,
              tables: tuple[str, ...] = LOAD_ORDER, stop_after: str | None = None) -> LoadResult:
    """Load one batch into ``warehouse``.

    ``tables`` limits the load to some tables.  A fact loaded without its
    dimensions is checked against the stored ones: rows with a member that is
    not stored stop the load.  ``stop_after`` interrupts the load right after
    that table is written, to exercise restarts.
    """
    with frozen_until_done(warehouse.spark):
        return _load(freeze_matched(batch), warehouse, batch_id, tables, stop_after)


def _load(matched: Batch, warehouse: Warehouse, batch_id: str, tables: tuple[str, ...],
          stop_after: str | None) -> LoadResult:
    staged: dict[str, DataFrame] = {}
    for table in LOAD_ORDER[:-1]:
        if table in tables:
            staged[table] = stage_new_members(matched, warehouse, SPECS[table])

    fact = None
    if FACT_TABLE in tables:
        full = {
            t: warehouse.read(t).unionByName(staged[t]) if t in staged else warehouse.read(t)
            for t in ("Dim_Fecha", "Dim_Ubicacion", "Dim_Licencia")
        }
        fact = freeze(fact_rows(matched, full))
        missing_id = F.col("id_fecha").isNull() | F.col("id_ubicacion").isNull() | F.col("id_licencia").isNull()
        check = fact.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(missing_id, 1)).alias("bad")).first()
        if check["bad"]:
            raise IntegrityError(f"{check['bad']} fact rows with unresolved dimension ids; nothing was written")

    loaded: dict[str, int] = {}
    if staged:
        tagged = [staged[t].select(F.lit(t).alias("table")) for t in staged]
        counts = reduce(DataFrame.unionByName, tagged).groupBy("table").count().collect()
        loaded.update({t: 0 for t in staged})
        loaded.update({r["table"]: r["count"] for r in counts})
    for table in LOAD_ORDER[:-1]:
        if table in staged:
            warehouse.append(table, staged[table])
            log.info("appended %d new members to %s", loaded[table], table)
            if stop_after == table:
                raise LoadInterrupted(table)
    if fact is not None:
        loaded[FACT_TABLE] = check["rows"]
        warehouse.replace_batch(fact, batch_id)
        log.info("wrote %d fact rows as batch %s", loaded[FACT_TABLE], batch_id)
        if stop_after == FACT_TABLE:
            raise LoadInterrupted(FACT_TABLE)
    return LoadResult(loaded)


# --- inputs -----------------------------------------------------------------

def batch_of_lines(terraces: DataFrame, licences: DataFrame) -> Batch:
    """Raw terrace and licence lines, null tokens as NULL, cleaned for a load.
    Numbers may come as text or as numbers."""
    kept = deduplicate_licences(type_licences(drop_sparse_columns(licences, SOURCE_COLUMNS)))
    return Batch(*cleaned_sides(normalise_terraces(terraces), kept))


def integrated_batch(spark: SparkSession, source_dir: str, licence_file: str = LICENCIAS_FILE) -> Batch:
    """The April 2021 terraces and the kept licences of one delivered file."""
    kept, _ = kept_licences(spark, source_dir, licence_file)
    return Batch(*cleaned_sides(terraces_normalised(spark, source_dir), kept))


def batch_of(file_name: str) -> str:
    """The yyyymm batch id at the end of a delivered file name."""
    stem = file_name.rsplit(".", 1)[0]
    return stem.rsplit("_", 1)[-1]


def fact_with_members(warehouse: Warehouse) -> DataFrame:
    """The fact rows with the values of their members in place of the three ids."""
    fact = fact_of(warehouse)
    for table in ("Dim_Ubicacion", "Dim_Licencia", "Dim_Fecha"):
        spec = SPECS[table]
        members = warehouse.read(table).select(spec.id_col, *spec.keys)
        rest = [c for c in fact.columns if c != spec.id_col]
        fact = fact.join(members, spec.id_col, "left").select(*spec.keys, *rest)
    return fact


def fact_of(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS)


# --- jobs -------------------------------------------------------------------

def licence_terrace_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the April 2021 star into a fresh warehouse; return its fact rows."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE))
    return fact_of(warehouse)


def _dimension_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE), tables=(table,))
    return warehouse.read(table)


def dim_fecha_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension of the observed declaration dates (NULL date included)."""
    return _dimension_job(spark, source_dir, "Dim_Fecha")


def dim_licencia_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence dimension of the licences that matched a terrace."""
    return _dimension_job(spark, source_dir, "Dim_Licencia")


def dim_ubicacion_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension of the integrated rows' terrace-side addresses."""
    return _dimension_job(spark, source_dir, "Dim_Ubicacion")


def dim_terraza_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The terrace dimension (natural id) of terraces that matched a licence."""
    return _dimension_job(spark, source_dir, "Dim_Terraza")


def dim_local_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The premises dimension (natural id, licence-side sign, terrace-side status)."""
    return _dimension_job(spark, source_dir, "Dim_Local")


def sign_conflicts(dim_local: DataFrame) -> DataFrame:
    """Premises held more than once in the premises dimension."""
    return (
        dim_local.groupBy("id_local")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_distinct("rotulo").alias("signs"),
            F.count_distinct("desc_situacion_local").alias("statuses"),
        )
        .where(F.col("members") > 1)
    )


def premises_sign_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premises with several signs or statuses in the premises dimension."""
    return sign_conflicts(dim_local_build(spark, source_dir))


def area_by_year(fact: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Fact rows and summed declared area per declaration year (NULL year included)."""
    years = dim_fecha.select("id_fecha", "anio")
    joined = fact.join(years, fact["id_fecha"] == years["id_fecha"], "left")
    return joined.groupBy("anio").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("superficie_es"), F.lit(0.0)).alias("superficie_es"),
    )


def star_area_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and terrace area per declaration year of the loaded star."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE))
    return area_by_year(fact_of(warehouse), warehouse.read("Dim_Fecha"))


def area_by_district(fact: DataFrame, dim_ubicacion: DataFrame) -> DataFrame:
    """Fact rows, distinct terraces and summed declared area per location district."""
    places = dim_ubicacion.select("id_ubicacion", "desc_distrito")
    joined = fact.join(places, fact["id_ubicacion"] == places["id_ubicacion"], "left")
    return joined.groupBy("desc_distrito").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("id_terraza").alias("terraces"),
        F.coalesce(F.sum("superficie_es"), F.lit(0.0)).alias("superficie_es"),
    )


def star_area_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, terraces and declared area per district of the loaded star."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE))
    return area_by_district(fact_of(warehouse), warehouse.read("Dim_Ubicacion"))


def checked_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the licences of April 2021, then those of April 2022, against the
    dimensions of April 2021.  One row per batch: its joined rows, those without
    a date, location or licence member, and its rows in the fact table."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    first = integrated_batch(spark, source_dir)
    load_star(first, warehouse, batch_of(LICENCIAS_FILE), tables=("Dim_Fecha", "Dim_Licencia", "Dim_Ubicacion"))
    later = integrated_batch(spark, source_dir, LICENCIAS_2022_FILE)
    batches = {batch_of(LICENCIAS_FILE): first, batch_of(LICENCIAS_2022_FILE): later}
    checks = [(name, *astuple(load_checked_fact(batch, warehouse, name))) for name, batch in batches.items()]
    report = spark.createDataFrame(
        checks, "batch string, joined_rows bigint, no_fecha bigint, no_ubicacion bigint, no_licencia bigint"
    )
    stored = warehouse.read(FACT_TABLE).groupBy(F.col(BATCH_COLUMN).alias("batch")).agg(F.count("*").alias("loaded_rows"))
    return report.join(stored, "batch", "left").fillna(0, ["loaded_rows"])


def seed_stored_dimensions(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> None:
    """Put the dimensions left by an earlier load into ``warehouse``."""
    warehouse.seed("Dim_Fecha", read_extract(spark, source_dir, "stored_dim_fecha"))
    warehouse.seed("Dim_Licencia", read_extract(spark, source_dir, "stored_dim_licencia"))


def star_repeat_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the April 2021 batch into a warehouse already holding earlier
    members; only new members are added and stored ids are reused."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    seed_stored_dimensions(spark, source_dir, warehouse)
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE))
    return fact_of(warehouse)


def location_repeat_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the April 2021 batch into a warehouse that holds locations already;
    return all its locations, each with the number of fact rows that use it."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    warehouse.seed("Dim_Ubicacion", read_extract(spark, source_dir, "stored_dim_ubicacion"))
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE))
    uses = fact_of(warehouse).groupBy("id_ubicacion").agg(F.count("*").alias("fact_rows"))
    return warehouse.read("Dim_Ubicacion").join(uses, "id_ubicacion", "left").fillna(0, ["fact_rows"])


def star_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load stopped after its third dimension, then restarted to completion."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    integrated = integrated_batch(spark, source_dir)
    try:
        load_star(integrated, warehouse, batch_of(LICENCIAS_FILE), stop_after="Dim_Ubicacion")
    except LoadInterrupted:
        log.info("load stopped after Dim_Ubicacion; restarting")
    load_star(integrated, warehouse, batch_of(LICENCIAS_FILE))
    return fact_of(warehouse)


def snapshot_star_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the April 2021 batch, then the April 2022 licence batch, into one
    warehouse; return the licence dimension after both."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    for licence_file in (LICENCIAS_FILE, LICENCIAS_2022_FILE):
        load_star(integrated_batch(spark, source_dir, licence_file), warehouse, batch_of(licence_file))
    return warehouse.read("Dim_Licencia")


def orphans(batch: Batch, stored_fecha: DataFrame, stored_licencia: DataFrame) -> DataFrame:
    """Date and licence members the integrated rows need but the stored
    dimensions lack, with the number of rows lacking each.  A NULL date never
    matches a stored date.

    Each licence counts once per terrace of its premises, so the rows of every
    member are known without joining the lines.
    """
    uses = batch.terraces.groupBy(F.col(PREMISES).alias("__premises")).agg(F.count(F.lit(1)).alias("__uses"))
    licences = batch.licences.select(PREMISES, "Fecha_Dec_Lic", *LICENCE_MEMBER)
    counted = licences.join(uses, licences[PREMISES].eqNullSafe(uses["__premises"]))

    def missing(dimension: str, stored: DataFrame, key_map: dict[str, str], member: Column) -> DataFrame:
        needed = counted.groupBy(*key_map).agg(F.sum("__uses").alias("rows"))
        absent = missing_members(needed, stored, key_map, null_safe=False)
        return absent.groupBy(F.lit(dimension).alias("dimension"), member.alias("member")).agg(F.sum("rows").alias("rows"))

    date_text = F.coalesce(F.date_format("Fecha_Dec_Lic", "yyyy-MM-dd"), F.lit("null"))
    return missing("Dim_Fecha", stored_fecha, {"Fecha_Dec_Lic": "fecha"}, date_text).unionByName(
        missing("Dim_Licencia", stored_licencia, {c: c for c in LICENCE_MEMBER}, F.concat_ws("|", *LICENCE_MEMBER))
    )


def fact_orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity gate against the stored dimensions: any row means no fact may be written."""
    return orphans(
        integrated_batch(spark, source_dir),
        read_extract(spark, source_dir, "stored_dim_fecha"),
        read_extract(spark, source_dir, "stored_dim_licencia"),
    )


def warehouse_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the built licence members missing from the stored licence table."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    warehouse.seed("Dim_Licencia", read_extract(spark, source_dir, "stored_dim_licencia"))
    load_star(integrated_batch(spark, source_dir), warehouse, batch_of(LICENCIAS_FILE), tables=("Dim_Licencia",))
    return warehouse.read("Dim_Licencia")


def merge_duplicate_members(source: Warehouse, target: Warehouse) -> DataFrame:
    """Write the tables of ``source`` to the empty warehouse ``target`` with one id
    per member, the lowest, and the fact rows pointing to it.

    ``source`` stays as it is, so a repair that stops can be started again.
    Returns, for every id that a dimension held, the id now standing for it and
    the fact rows with it before and after.
    """
    fact = repointed = source.read(FACT_TABLE)
    held = {}
    for table in ("Dim_Fecha", "Dim_Licencia", "Dim_Ubicacion"):
        spec = SPECS[table]
        same = Window.partitionBy(*spec.keys)
        held[table] = source.read(table).withColumn("kept_id", F.min(spec.id_col).over(same))
        target.append(table, held[table].where(F.col(spec.id_col) == F.col("kept_id")))
        surplus = held[table].where(F.col(spec.id_col) != F.col("kept_id")).select(spec.id_col, "kept_id")
        repointed = repointed.join(surplus, spec.id_col, "left")
        repointed = repointed.withColumn(spec.id_col, F.coalesce("kept_id", spec.id_col)).drop("kept_id")
    repointed.select(*fact.columns).write.partitionBy(BATCH_COLUMN).parquet(target.path(FACT_TABLE))

    def uses(rows: DataFrame, id_col: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias(name))

    reports = []
    for table, ids in held.items():
        id_col = SPECS[table].id_col
        named = ids.select(F.lit(table).alias("dimension"), F.col(id_col).alias("id"), "kept_id")
        before, after = uses(fact, id_col, "rows_before"), uses(target.read(FACT_TABLE), id_col, "rows_after")
        reports.append(named.join(before, "id", "left").join(after, "id", "left"))
    columns = ("dimension", "id", "kept_id", "rows_before", "rows_after")
    return reduce(DataFrame.unionByName, reports).fillna(0, columns[3:]).select(*columns)


def duplicate_members(stored_fecha: DataFrame, stored_licencia: DataFrame) -> DataFrame:
    """Natural members stored under more than one id, with their lowest id."""
    def dups(df: DataFrame, dimension: str, member, id_col: str) -> DataFrame:
        return (
            df.groupBy(member.alias("member"))
            .agg(F.count(F.lit(1)).alias("ids"), F.min(id_col).alias("kept_id"))
            .where(F.col("ids") > 1)
            .select(F.lit(dimension).alias("dimension"), "member", "ids", "kept_id")
        )

    return dups(stored_fecha, "Dim_Fecha", F.date_format("fecha", "yyyy-MM-dd"), "id_fecha").unionByName(
        dups(stored_licencia, "Dim_Licencia", F.concat_ws("|", *[F.col(c) for c in LICENCE_MEMBER]), "id_licencia")
    )


def stored_duplicate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of stored dimension members held under several ids."""
    return duplicate_members(
        read_extract(spark, source_dir, "stored_dim_fecha"),
        read_extract(spark, source_dir, "stored_dim_licencia"),
    )

