"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight dimensions at random and rounded to the
nearest point of the E8 lattice, once for each of several tables.  Vectors
close to each other fall into the same cell or neighbouring ones, so each
vector also looks into the cells next nearest to it.  Every pair that meets is
checked by its cosine in double precision.

Pairs are written out only for cells that are home to few vectors, so their
number grows with the vectors.  The vectors of a crowded cell are compared in
blocks, which return the number of links of each vector and just enough links
to connect those that belong together.

With the defaults, vectors of 64 dimensions with a cosine of exactly 0.98 miss
each other about once in 20,000 pairs, closer ones less often.  The projection
keeps more of shorter vectors, so their cells are made larger by as much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.operators.components import connected_components
from civicstar.llm.rows import ROW, with_row_id
from civicstar.session import freeze

TABLES = 4
#: Cells that a vector looks into besides its own.
PROBES = 16
#: Length of a projected unit vector of 64 or more dimensions if nothing were
#: lost; larger means smaller cells.
SCALE = 8.0
#: A cell that is home to more vectors than this is compared in blocks.
CROWD = 100
#: Vectors on each side of a block.
BLOCK = 2000
#: Columns that tell cells apart.
CELL = ["space", "place", "cell"]


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = a, b
            found.append(step)
    found += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(found)


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    point = np.rint(x)
    error = x - point
    worst = np.abs(error).argmax(axis=1)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    point[odd, worst[odd]] += np.where(error[odd, worst[odd]] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: even integer points, or those moved by a half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _cell(points: np.ndarray) -> np.ndarray:
    """One long for each lattice point: twice its coordinates, a byte each."""
    return np.ascontiguousarray((2 * points).astype(np.int8)).view(np.int64)[:, 0]


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """Rows of equal length scaled to length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def lattice_cells(x: np.ndarray, table: int, probes: int, scale: float) -> np.ndarray:
    """Own cell and the `probes` next nearest ones, per row of unit vectors."""
    # Of `size` dimensions, the projection keeps 8 / size of a squared distance, at most all.
    scale *= min(1.0, np.sqrt(max(8, x.shape[1]) / 64))
    directions = np.random.default_rng([table, x.shape[1]]).normal(size=(max(8, x.shape[1]), 8))
    y = x @ (np.linalg.qr(directions)[0] * scale)[: x.shape[1]]
    home, steps = nearest_point(y), shortest_vectors()
    closest = np.argpartition(-((y - home) @ steps.T), probes, axis=1)[:, :probes]
    around = home[:, None, :] + steps[closest]
    return np.column_stack([_cell(home), _cell(around.reshape(-1, 8)).reshape(len(x), probes)])


def _comparable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda v: v != 0)


def _cells_of(vectors: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """Each vector with its `home` cell and those it looks into, per table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("embedding")
            lengths = column.value_lengths().to_numpy()
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                x = unit_vectors(column.take(pa.array(same)))
                for table in range(tables):
                    cells = lattice_cells(x, table, probes, scale)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("space").take(pa.array(np.repeat(same, probes + 1))),
                            pa.array(np.full(cells.size, table, np.int32)),
                            pa.array(cells.ravel()),
                            pa.array(np.tile(np.arange(probes + 1) == 0, len(x))),
                            pa.array(np.repeat(ids[same], probes + 1)),
                        ],
                        ["space", "place", "cell", "home", "id"],
                    )

    schema = "space long, place int, cell long, home boolean, id long"
    return vectors.select("id", "space", "embedding").mapInArrow(run, schema)


def _links_in_pairs(hashed: DataFrame, crowds: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Links `a` < `b` between vectors that meet, but in no crowded cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths = batch.column("left").value_lengths().to_numpy()
                for length in np.unique(lengths):
                    rows = pa.array(np.flatnonzero(lengths == length))
                    part = batch.take(rows)
                    x, y = unit_vectors(part.column("left")), unit_vectors(part.column("right"))
                    near = pa.array(np.einsum("ij,ij->i", x, y) >= least)
                    yield part.select(["a", "b"]).filter(near)

    quiet = hashed.join(crowds, CELL, "left_anti")
    homes = quiet.where("home").select(*CELL, F.col("id").alias("other"))
    met = quiet.join(homes, CELL).where("id != other")
    pairs = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    left, right = (
        vectors.select(F.col("id").alias(name), F.struct("embedding", "seen", "lived").alias(side))
        for name, side in (("a", "left"), ("b", "right"))
    )
    crowded = F.arrays_overlap("left.seen", "right.lived") | F.arrays_overlap("left.lived", "right.seen")
    apart = pairs.join(left, "a").join(right, "b").where(~crowded)
    columns = ["a", "b", F.col("left.embedding").alias("left"), F.col("right.embedding").alias("right")]
    return apart.select(*columns).mapInArrow(run, "a long, b long")


def _meet_earlier(left: pa.Table, right: pa.Table, crowd: int) -> np.ndarray:
    """Which rows of `left` and `right` also meet in a crowd of a lower number."""

    def members(side: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        lists = side.column(column).combine_chunks()
        rows = np.repeat(np.arange(len(side)), lists.value_lengths().to_numpy())
        numbers = lists.flatten().to_numpy()
        return rows[numbers < crowd], numbers[numbers < crowd]

    met = np.zeros((len(left), len(right)), bool)
    for a, b in (("seen", "lived"), ("lived", "seen")):
        (rows, ours), (columns, theirs) = members(left, a), members(right, b)
        shared = np.intersect1d(ours, theirs)
        for start in range(0, len(shared), BLOCK):
            some = shared[start : start + BLOCK]
            x, y = np.zeros((len(left), len(some)), np.float32), np.zeros((len(right), len(some)), np.float32)
            for flags, at, numbers in ((x, rows, ours), (y, columns, theirs)):
                known = np.isin(numbers, some)
                flags[at[known], np.searchsorted(some, numbers[known])] = 1
            met |= x @ y.T > 0
    return met


def _connected(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, a row that it is connected to, or -1."""
    of_row, of_column = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for first in np.flatnonzero(near.any(axis=1)):
        rows = np.array([first]) if of_row[first] < 0 else np.array([], int)
        while rows.size:
            of_row[rows] = first
            columns = np.flatnonzero(near[rows].any(axis=0) & (of_column < 0))
            of_column[columns] = first
            rows = np.flatnonzero(near[:, columns].any(axis=1) & (of_row < 0))
    return of_row, of_column


def _links_in_crowds(members: DataFrame, vectors: DataFrame, least: float, block: int) -> DataFrame:
    """`others`, the vectors linked to `id` with their copies, and `head`, one it
    is connected to.  Both are parts: an `id` has a row for each block.

    A pair counts in the first crowd where it meets.
    """

    def compare(rows: pa.Table) -> pa.Table:
        native = rows.column("native").to_numpy()
        left, right = rows.filter(pa.array(native)), rows.filter(pa.array(~native))
        ids, others = left.column("id").to_numpy(), right.column("id").to_numpy()
        parts = []
        if len(ids) and len(others):
            x, y = (unit_vectors(side.column("embedding").combine_chunks()) for side in (left, right))
            # Two vectors at home here meet twice.
            once = np.where(right.column("home").to_numpy(), ids[:, None] < others, ids[:, None] != others)
            near = (x @ y.T >= least) & once
            near &= ~_meet_earlier(left, right, rows.column("crowd")[0].as_py())
            heads = _connected(near)
            counts = near @ right.column("copies").to_numpy(), left.column("copies").to_numpy() @ near
            parts = [(i[h >= 0], n[h >= 0], ids[h[h >= 0]]) for i, n, h in zip((ids, others), counts, heads)]
        columns = [np.concatenate([np.array([], np.int64), *(part[i] for part in parts)]) for i in range(3)]
        return pa.table(columns, names=["id", "others", "head"])

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one block of its own side, against every block of the other."""
        number = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks"))
        against = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        return side.withColumn(own, number).withColumn(other, against)

    sized = members.withColumns({f"{c}_blocks": F.ceil(F.col(f"{c}s") / block) for c in ("native", "member")})
    full = sized.join(vectors.select("id", "embedding", "copies", "seen", "lived"), "id")
    natives = dealt(full.where("home"), "native", "member").withColumn("side", F.lit(True))
    everyone = dealt(full, "member", "native").withColumn("side", F.lit(False))
    columns = ["id", "home", "embedding", "copies", "seen", "lived", "crowd"]
    blocks = natives.unionByName(everyone).select(
        *columns, F.struct("native", "member").alias("block"), F.col("side").alias("native")
    )
    return blocks.groupBy("crowd", "block").applyInArrow(compare, "id long, others long, head long")


def near_embeddings(
    table: DataFrame,
    least_cosine: float = 0.98,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    tables: int = TABLES,
    probes: int = PROBES,
    scale: float = SCALE,
    crowd: int = CROWD,
    block: int = BLOCK,
) -> DataFrame:
    """One row per vector: `vec_id`, `n_links`, `component_id` (the smallest id
    its links reach) and `kept`, true if that is its own.

    Vectors are linked if their labels are equal and not null, their lengths
    are equal and their cosine is `least_cosine` or more.  Vectors that are
    null, empty, zero, or hold null or non-finite components have no links.
    Copies of a vector are compared once and counted as often as they occur.
    """
    rows = with_row_id(table).select(
        ROW,
        F.col(vec_id).alias("vec_id"),
        F.col(embedding).cast("array<double>").alias("embedding"),
        F.col(label).alias("label"),
    )
    valid = F.coalesce(_comparable(F.col("embedding")) & F.col("label").isNotNull(), F.lit(False))
    rows = freeze(rows.withColumn("valid", valid))
    distinct = rows.where("valid").groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("lowest")
    )
    # Vectors share a space if labels and lengths agree; a clash only costs comparisons.
    vectors = freeze(
        distinct.withColumn("id", F.monotonically_increasing_id()).withColumn(
            "space", F.xxhash64("label", F.size("embedding"))
        )
    )
    hashed = freeze(_cells_of(vectors, tables, probes, scale))
    sizes = hashed.groupBy(*CELL).agg(F.count_if("home").alias("natives"), F.count("*").alias("members"))
    crowds = freeze(sizes.where(F.col("natives") > crowd).withColumn("crowd", F.monotonically_increasing_id()))
    members = freeze(hashed.join(crowds, CELL).select("id", "home", "crowd", "natives", "members"))
    places = members.groupBy("id").agg(
        F.collect_list("crowd").alias("seen"), F.collect_list(F.when(F.col("home"), F.col("crowd"))).alias("lived")
    )
    none = F.array().cast("array<long>")
    vectors = vectors.join(places, "id", "left").withColumns({c: F.coalesce(c, none) for c in ("seen", "lived")})
    pairs = freeze(_links_in_pairs(hashed, crowds, vectors, least_cosine))
    counted = freeze(_links_in_crowds(members, vectors, least_cosine, block))
    copies = vectors.select(F.col("id").alias("b"), "copies")
    near = (
        pairs.union(pairs.select("b", "a"))
        .join(copies, "b")
        .select(F.col("a").alias("id"), F.col("copies").alias("others"))
        .union(counted.select("id", "others"))
        .groupBy("id")
        .agg(F.sum("others").alias("others"))
    )
    links = pairs.union(counted.where("id != head").select("id", "head")).distinct()
    roots = connected_components(freeze(links))
    rooted = (
        vectors.join(near, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
    )
    heads = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    found = rooted.join(heads, "root").select(
        "label",
        "embedding",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        "component_id",
    )
    linked = rows.where("valid").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
