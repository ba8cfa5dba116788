"""Exact duplicates by deterministic block naming.

Normalised texts are cut into blocks of a fixed size.  Blocks are sorted by
digest and every distinct one gets an integer name; names of neighbouring
blocks are then paired and the pairs named, until each document has a single
name.  Two documents share it exactly when their texts are equal: blocks with
equal digests are compared byte by byte, and if they differ they are named by
their content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.rows import ROW, ascii_lower, stored, with_row_id
from civicstar.session import freeze

#: Most texts have several blocks of this size.
BLOCK_BYTES = 1024


def _blocks(texts: DataFrame, size: int, digest: Callable[[Column], Column]) -> DataFrame:
    """One row per block: `__row`, `part` from 0, `block` and its `digest`."""
    data = F.col("normal").cast("binary")
    last = F.greatest(F.floor((F.octet_length(data) - 1) / size), F.lit(0)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size))
    )
    return texts.select(ROW, F.posexplode(pieces).alias("part", "block")).withColumn(
        "digest", digest(F.col("block"))
    )


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """`__row`, `part` and `name`, equal for equal blocks only."""
    names = freeze(
        blocks.groupBy("digest")
        .agg(F.min("block").alias("low"), F.max("block").alias("high"))
        .select("digest", (F.col("low") != F.col("high")).alias("mixed"))
        .withColumn("name", F.monotonically_increasing_id())
    )
    named = blocks.select(ROW, "part", "digest").join(names.where(~F.col("mixed")), "digest")
    named = named.select(ROW, "part", "name")
    mixed = names.where("mixed").select("digest")
    if mixed.isEmpty():
        return named
    # Different blocks met under one digest: name these by content, below zero.
    unclear = blocks.join(mixed, "digest", "left_semi")
    by_content = freeze(
        unclear.select("digest", "block")
        .distinct()
        .withColumn("name", -1 - F.monotonically_increasing_id())
    )
    return named.union(unclear.join(by_content, ["digest", "block"]).select(ROW, "part", "name"))


def name_documents(
    texts: DataFrame, block_bytes: int = BLOCK_BYTES, digest: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """`__row`, `level` and `name` for each row of `texts` (`__row`, `normal`).

    Texts are equal exactly when both level and name are.
    """
    parts = freeze(_name_blocks(_blocks(texts, block_bytes, digest)))
    counts = parts.groupBy(ROW).agg(F.max("part").alias("last"))
    single = counts.where("last = 0").select(ROW)
    done = parts.join(single, ROW, "left_semi").select(ROW, F.lit(0).alias("level"), "name")
    parts = parts.join(single, ROW, "left_anti")
    level = 0
    while not parts.isEmpty():
        level += 1
        side = F.col("part") % 2
        pairs = freeze(
            parts.groupBy(ROW, F.floor(F.col("part") / 2).alias("part")).agg(
                F.max(F.when(side == 0, F.col("name"))).alias("left"),
                F.max(F.when(side == 1, F.col("name"))).alias("right"),
                F.max(F.col("part")).alias("last"),
            )
        )
        names = freeze(
            pairs.select("left", "right").distinct().withColumn("name", F.monotonically_increasing_id())
        )
        same = (pairs["left"] == names["left"]) & pairs["right"].eqNullSafe(names["right"])
        named = freeze(pairs.join(names, same).select(ROW, "part", "name"))
        single = named.groupBy(ROW).agg(F.max("part").alias("last")).where("last = 0").select(ROW)
        finished = named.join(single, ROW, "left_semi")
        done = done.union(finished.select(ROW, F.lit(level).alias("level"), "name"))
        parts = named.join(single, ROW, "left_anti")
    return done


def exact_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: `__row`, `doc_id`, `keep_id`, `group_size`, `kept`
    and `text_sha256` of the normalised text.

    Texts are equal if they are the same after lower-casing A-Z; null counts as
    empty.  Of each group the row with the largest id stays; among rows that
    repeat this id, exactly one does.  Null ids rank lowest.
    """
    texts = with_row_id(docs).select(
        ROW,
        F.col(doc_id).alias("doc_id"),
        ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("normal"),
    )
    names = name_documents(texts.select(ROW, "normal"), block_bytes)
    rows = freeze(
        texts.select(ROW, "doc_id", F.sha2("normal", 256).alias("text_sha256")).join(names, ROW)
    )
    groups = rows.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", ROW)).alias("best"), F.count("*").alias("group_size")
    )
    return rows.join(groups, ["level", "name"]).select(
        ROW,
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col(f"best.{ROW}")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with their columns."""
    docs = stored(docs)
    kept = exact_duplicates(docs, text, doc_id).where("kept").select(ROW)
    return with_row_id(docs).join(kept, ROW, "left_semi").drop(ROW)
