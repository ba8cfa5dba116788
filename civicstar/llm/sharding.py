"""Contiguous shards of near-equal size.

Documents are put in the order of their text's hash, so equal texts stand
together and form one atomic group.  The shard capacity is the smallest for
which cutting greedily along that order needs no more than the wanted number
of shards.  It is found by binary search over sums of hash ranges: a range is
split further only where a cut may fall inside it, the largest first, so the
driver sees some ten thousand sums at a time at most, however many documents
there are, and the cuts are still exact.
"""

from __future__ import annotations

from bisect import bisect_right
from heapq import nlargest
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.rows import ROW, running_total, with_row_id
from civicstar.session import freeze

_BITS_PER_STEP = 10
#: Ranges that are split at a time.  One text with many copies leaves most cuts unsure
#: until its own range is small; splitting all others meanwhile would list every document.
_SPLIT_AT_ONCE = 64


class HashRange(NamedTuple):
    """Documents whose hashes lie from `first` to `last`; one group if both are equal.

    They are all those that share the bits from `shift` up.
    """

    first: int
    last: int
    size: int
    shift: int


def text_size(text: Column) -> Column:
    """UTF-8 bytes plus one for the separator; null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def greedy_ends(ends: list[int], capacity: int, shards: int, whole: list[bool] | None = None) -> list[int]:
    """Where each shard ends when it takes all that fits into `capacity`.

    `ends` are running sums of sizes.  Ranges not `whole` may be cut anywhere;
    without `whole`, no range is cut.
    """
    cuts, position = [], 0
    for _ in range(shards):
        k = bisect_right(ends, position + capacity)
        if k == len(ends):
            position = ends[-1]
        elif whole is not None and not whole[k]:
            position += capacity
        else:
            position = max(position, ends[k - 1] if k else 0)
        cuts.append(position)
    return cuts


def smallest_capacity(ends: list[int], shards: int, whole: list[bool] | None = None) -> int:
    """The smallest capacity for which greedy cutting reaches the end."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(ends, middle, shards, whole)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _sums(rows: DataFrame, ranges: list[HashRange]) -> list[HashRange]:
    """The parts of `ranges` that the next lower bits tell apart; of all rows without `ranges`."""
    part = lambda shift: F.struct(F.lit(shift).alias("shift"), F.shiftright("text_hash", shift).alias("bits"))
    if ranges:
        inside = []
        for shift in {r.shift for r in ranges}:
            wanted = [r.first >> shift for r in ranges if r.shift == shift]
            inside.append(F.when(F.shiftright("text_hash", shift).isin(wanted), part(max(0, shift - _BITS_PER_STEP))))
        rows = rows.withColumn("part", F.coalesce(*inside)).where(F.col("part").isNotNull())
    else:
        rows = rows.withColumn("part", part(64 - _BITS_PER_STEP))
    sums = rows.groupBy("part").agg(F.min("text_hash"), F.max("text_hash"), F.sum("size"))
    return [HashRange(*row[1:], row["part"]["shift"]) for row in sums.collect()]


def find_cuts(rows: DataFrame, shards: int) -> list[int]:
    """The last hash of every shard but the final one.

    `rows` is a stored table of `text_hash` and `size`.
    """
    ranges = sorted(_sums(rows, []))
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        whole = [r.first == r.last for r in ranges]
        capacity = smallest_capacity(ends, shards)
        # The true cuts lie between these two, whatever the ranges hold inside.
        earliest = greedy_ends(ends, smallest_capacity(ends, shards, whole), shards)
        latest = greedy_ends(ends, capacity, shards, whole)
        unsure = [
            r
            for r, end, one in zip(ranges, ends, whole, strict=True)
            if not one
            and any(a < end and end - r.size < b for a, b in zip(earliest[:-1], latest[:-1], strict=True))
        ]
        if not unsure:
            cuts = greedy_ends(ends, capacity, shards)
            return [ranges[max(0, bisect_right(ends, c) - 1)].last for c in cuts[:-1]]
        largest = nlargest(_SPLIT_AT_ONCE, unsure, key=lambda r: r.size)
        ranges = sorted([*(set(ranges) - set(largest)), *_sums(rows, largest)])
    return []


def shard_of(text_hash: Column, cuts: list[int]) -> Column:
    """Number of the shard that holds a text hash."""
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (text_hash > cut).cast("int")
    return shard


def assign_shards(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: `doc_id`, `size`, `text_crc32`, `shard` from 0, and
    `slot`, its gapless place in the shard.

    Sizes are near equal: no other cutting of the same order has a smaller
    largest shard.  Equal texts share a shard; if copies of one text outweigh a
    shard, theirs is larger than the others.  Null texts count as empty with
    checksum 0.  An empty table gives no rows; shards can stay empty if there
    are fewer texts than shards.
    """
    rows = freeze(
        with_row_id(docs).select(
            ROW,
            F.col(doc_id).alias("doc_id"),
            text_size(F.col(text)).alias("size"),
            F.coalesce(F.crc32(F.col(text)), F.lit(0)).cast("long").alias("text_crc32"),
            F.xxhash64(F.col(text)).alias("text_hash"),
        )
    )
    placed = rows.select(
        "*",
        shard_of(F.col("text_hash"), find_cuts(rows, shards)).alias("shard"),
        F.xxhash64("doc_id", "text_hash", ROW).alias("__order"),
        F.lit(1).alias("__one"),
    )
    numbered = running_total(placed, "shard", "__order", "__one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text") -> None:
    """Write whole documents to `path`, one folder `shard=N` for each shard."""
    rows = freeze(docs.select(text_size(F.col(text)).alias("size"), F.xxhash64(F.col(text)).alias("text_hash")))
    shard = shard_of(F.xxhash64(F.col(text)), find_cuts(rows, shards))
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)
