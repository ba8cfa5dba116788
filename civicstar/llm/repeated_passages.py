"""Removing passages that occur more than once, byte by byte.

A window is a run of `LENGTH` bytes of one document.  Every byte of a window
that also starts anywhere else is removed.

Comparing all windows would take a row for each byte.  Instead, each window is
assigned to the smallest of the block hashes inside it.  Equal windows have the
same smallest block, at the same place, so only windows of equal blocks can be
equal.  Neighbouring windows mostly share their block; together they form a
stretch of text.  Where whole stretches are equal, all their windows are.
Where a block occurs in different stretches, repeated passages begin or end.
Such stretches are cut into pieces of a few windows, which are compared in the
same way by the bytes that all windows of a piece share.  Only pieces that still
differ around equal bytes are compared window by window.

The jobs look for windows that occur once, as a count of one also tells where
the window is.  All others repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.rows import LARGE_GROUP, ROW, with_row_id
from civicstar.session import freeze

LENGTH = 400
_POSITION = np.uint64(2**32 - 1)
_random = np.random.default_rng(42)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = int(_random.integers(0, 2**63)) * 2 + 1
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def block_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of each run of `size` bytes that depends on its content only."""
    codes = _BYTES[np.frombuffer(data, np.uint8)]
    steps = np.full(len(data), _INVERSE)
    steps[0] = 1
    inverse = np.multiply.accumulate(steps)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * inverse, dtype=np.uint64)])
    steps[1:] = np.uint64(_BASE)
    hashes = (sums[size:] - sums[:-size]) * np.multiply.accumulate(steps)[: len(data) - size + 1]
    # Mix the bits, so that the smallest hash is as good as random.
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(29)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, values.max())]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window, place of the block and its hash, for each stretch of a text."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    size = length // 2
    hashes = block_hashes(data, size)
    # Of equal hashes the leftmost counts: the position is in the lower half.
    places = np.arange(len(hashes), dtype=np.uint64)
    smallest = sliding_minimum(hashes & ~_POSITION | places, length - size + 1) & _POSITION
    first = np.concatenate([[0], np.flatnonzero(np.diff(smallest)) + 1])
    last = np.append(first[1:], len(smallest)) - 1
    place = smallest[first].astype(np.int64)
    return first, last, place, hashes[place].view(np.int64)


def pieces(
    first: np.ndarray, more: np.ndarray, place: np.ndarray, length: int, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut stretches at every `step` windows, counted from the place of their block.

    Returns the number of the stretch, first window and last window of each
    piece, and where the `length - step + 1` bytes start that its windows share.
    Equal windows of equal blocks are in pieces that share equal bytes.
    """
    stretch = np.repeat(np.arange(len(first)), more + 1)
    window = np.arange(len(stretch)) - np.repeat(np.cumsum(more + 1) - more - 1 - first, more + 1)
    group = (place[stretch] - window) // step
    begin = np.flatnonzero(np.diff(stretch, prepend=-1) | np.diff(group, prepend=group[0]))
    end = np.append(begin[1:], len(stretch)) - 1
    return stretch[begin], window[begin], window[end], place[stretch[begin]] - group[begin] * step


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    # In a struct, the id has the same plan wherever this frame is used, which
    # lets Spark reuse the shuffle of the texts.
    return with_row_id(docs).select(
        ROW, F.struct(F.col(doc_id).alias("doc_id")).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")
    )


def _find_stretches(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = value.as_py()
                first, last, place, block = stretches(data, length)
                if len(first):
                    ends = (last + length).tolist()
                    whole = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True))
                    content = np.fromiter(whole, np.uint64, len(first)).view(np.int64)
                    spans = (x.astype(np.int32) for x in (first, last - first, place - first))
                    columns = [pa.array(x) for x in (np.full(len(first), row), *spans, block, content)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = [ROW, "first", "more", "ahead", "block", "content"]
    return texts.select(ROW, "text").mapInArrow(
        run, f"{ROW} long, first int, more int, ahead int, block long, content long"
    )


def _cut(texts: DataFrame, wanted: DataFrame, length: int, step: int) -> DataFrame:
    """The `wanted` stretches in pieces of up to `step` windows.

    `block` is the hash of the bytes that the windows of a piece share, `content`
    that of all its bytes.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row, value, parts in zip(*(batch.column(k) for k in (ROW, "text", "parts")), strict=True):
                data = value.as_py()
                first, more, ahead = (parts.values.field(k).to_numpy().astype(np.int64) for k in ("first", "more", "ahead"))
                known = parts.values.field("known").to_numpy(zero_copy_only=False)
                part, start, last, shared = pieces(first, more, first + ahead, length, step)
                inner = (digest(data[a : a + length - step + 1], 1) for a in shared.tolist())
                whole = (digest(data[a : b + length]) for a, b in zip(start.tolist(), last.tolist(), strict=True))
                columns = [
                    np.full(len(start), row.as_py()),
                    start.astype(np.int32),
                    (last - start).astype(np.int32),
                    *(np.fromiter(h, np.uint64, len(start)).view(np.int64) for h in (inner, whole)),
                    known[part],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [ROW, "first", "more", "block", "content", "known"]
    parts = wanted.groupBy(ROW).agg(F.collect_list(F.struct("first", "more", "ahead", "known")).alias("parts"))
    # All columns of `texts` go in, so that Spark shuffles the texts once for
    # these joins and the final one.
    joined = texts.join(parts, ROW)
    return joined.mapInArrow(run, f"{ROW} long, first int, more int, block long, content long, known boolean")


def single_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """`__row`, `first` and `more`: windows that start nowhere else, and how many such follow."""
    found = freeze(_find_stretches(texts, length))
    spot = [ROW, "first", "more"]
    place = [F.min(c).alias(c) for c in spot]  # exact where the count is one
    blocks = found.groupBy("block").agg(
        F.count("*").alias("uses"), (F.min("content") < F.max("content")).alias("mixed"), *place
    )
    alone = F.col("uses") == 1
    # At most 1000 blocks can each hold over a thousandth of the stretches, and one in
    # a million stretches can hold over a million.
    common = F.col("uses") > min(found.count() // 1000 + 1, LARGE_GROUP)
    blocks = freeze(
        blocks.where(alone | common | F.col("mixed")).select(
            F.when(~alone, F.col("block")).alias("block"),
            F.when(~alone, common).alias("common"),
            F.when(~alone, F.col("mixed")).alias("mixed"),
            *(F.when(alone, F.col(c)).alias(c) for c in spot),
        )
    )
    # Common blocks are broadcast, so that none sends all its stretches to one task.
    often = blocks.where("common").select("block", "mixed")
    rare = blocks.where("mixed AND NOT common").select("block")
    mixed = found.join(F.broadcast(often.where("mixed")), "block", "left_semi").union(
        found.join(F.broadcast(often), "block", "left_anti").join(rare, "block", "left_semi")
    )
    # One stretch stands for all that equal it; its windows are known to repeat.
    contents = mixed.groupBy("block", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct(*spot, "ahead")).alias("one")
    )
    wanted = contents.select("one.*", (F.col("copies") > 1).alias("known"))
    # The same again for pieces of these stretches.
    kinds = (
        _cut(texts, wanted, length, max(1, length // 25))
        .groupBy("block", "content")
        .agg((F.max("known") | (F.count("*") > 1)).alias("known"), F.min(F.struct(*spot)).alias("one"))
        .select("block", "known", "one.*")
    )
    shared = kinds.groupBy("block").agg(F.count("*").alias("kinds"), F.max("known").alias("known"), *place)
    single = shared.where("kinds = 1 AND NOT known").select(spot)
    wanted = kinds.join(shared.where("kinds > 1").select("block"), "block", "left_semi")
    windows = _cut(texts, wanted.withColumn("ahead", F.lit(0)), length, 1).groupBy("block", "content").agg(
        F.count("*").alias("n"), F.max("known").alias("known"), *place
    )
    return (
        blocks.where("block IS NULL").select(spot)
        .union(single)
        .union(windows.where("n = 1 AND NOT known").select(spot))
    )


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH
) -> DataFrame:
    """One row per document: `__row`, `doc_id`, `kept_text` (the bytes that
    stay), `n_bytes`, `n_removed`, `n_spans` (removed runs) and `kept_sha256`.

    Texts are taken as UTF-8 bytes, null as empty, and judged as they come in:
    all copies of a passage are removed.  Passages overlap but never cross
    documents.  Texts shorter than `length` stay as they are.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for value, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
                data = value.as_py()
                windows = max(0, len(data) - length + 1)
                once = np.zeros(windows + 1, np.int64)
                if runs.is_valid:
                    first, more = (runs.values.field(k).to_numpy() for k in ("first", "more"))
                    np.add.at(once, first, 1)
                    np.add.at(once, first + more + 1, -1)
                repeated = np.cumsum(once)[:windows] == 0
                change = np.zeros(len(data) + 1, np.int64)
                change[:windows] += repeated
                change[len(data) + 1 - windows :] -= repeated
                gone = np.cumsum(change) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("key").field(0), *columns], names)

    names = [ROW, "doc_id", "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    rows = _texts(docs, text, doc_id)
    runs = single_windows(rows, length).groupBy(ROW).agg(F.collect_list(F.struct("first", "more")).alias("runs"))
    kind = rows.schema["key"].dataType["doc_id"].dataType.simpleString()
    schema = f"{ROW} long, doc_id {kind}, kept_text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return rows.join(runs, ROW, "left").mapInArrow(run, schema)
