"""Removing word passages that an earlier document already has.

A window is a run of `LENGTH` words of one document.  Each word of a window is
removed if the same words also stand in a row in an earlier document.

A window's minimiser is the smallest hash of the short word groups in it.  Equal
windows have the same one, so they can be compared bucket by bucket.
Neighbouring windows mostly share theirs; they travel to its bucket as one
string, which is far shorter than all its windows.  There the windows are
sorted, and those that repeat lie next to each other.

Most strings need not travel.  Where copies of a whole string exist, all but the
earliest are removed at once.  The earliest is compared with the other strings of
its bucket, if there are any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.repeated_passages import sliding_minimum
from civicstar.llm.rows import ROW, join_groups, with_row_id
from civicstar.session import freeze

LENGTH = 50
#: Words in a group whose hash can be a minimiser.
GROUP = 8
#: A minimiser with more different strings has its windows compared one by one.
CROWDED = 5000
#: Strings that are compared in one step, on average.
_TOGETHER = 2000
#: Words whose hashes a worker remembers.
_REMEMBERED = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def strings(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of further windows and minimiser of each run of
    windows that share it.  A run has `length` windows at most."""
    count = len(words) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    if len(_hashes) > _REMEMBERED:
        _hashes.clear()
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(GROUP, length)
    groups = codes[: len(codes) - width + 1].copy()
    for k in range(1, width):
        groups = groups * _MIX + codes[k : k + len(groups)]
    groups = (groups ^ groups >> np.uint64(32)) * _MIX
    lowest = sliding_minimum(groups, length - width + 1)
    place = np.arange(count)
    new = np.append(True, lowest[1:] != lowest[:-1])
    begun = np.maximum.accumulate(np.where(new, place, 0))
    first = np.flatnonzero((place - begun) % length == 0)
    return first, np.diff(first, append=count) - 1, lowest[first].view(np.int64)


def _texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    # One struct, planned alike wherever it is used, lets Spark share the shuffle of the texts.
    key = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("doc_id"))
    return with_row_id(docs).select(ROW, key.alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def _find_strings(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, value in enumerate(batch.column("text")):
                words = value.as_py().split()
                first, more, minimiser = strings(words, length)
                if len(first):
                    ends = (first + more + length).tolist()
                    content = (xxhash.xxh3_64_intdigest(b" ".join(words[a:b])) for a, b in zip(first.tolist(), ends, strict=True))
                    content = np.fromiter(content, np.uint64, len(first)).view(np.int64)
                    same = pa.array(np.full(len(first), k))
                    spans = (pa.array(x.astype(np.int32)) for x in (first, more))
                    columns = [*(batch.column(c).take(same) for c in (ROW, "key")), *spans, pa.array(minimiser), pa.array(content)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = [ROW, "key", "first", "more", "minimiser", "content"]
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"{ROW} long, key {kind}, first int, more int, minimiser long, content long")


def _pack(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The `wanted` strings as text, with the place of their first window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, value in enumerate(batch.column("text")):
                words = value.as_py().split()
                parts = batch.column("parts")[k].values
                first, more = (parts.field(c).to_numpy().astype(np.int64) for c in ("first", "more"))
                packed = [b" ".join(words[a:b]) for a, b in zip(first.tolist(), (first + more + length).tolist(), strict=True)]
                same = pa.array(np.full(len(first), k))
                columns = [*(batch.column(c).take(same) for c in (ROW, "key")), *(parts.field(c) for c in ("first", "minimiser", "kinds"))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], names)

    names = [ROW, "key", "first", "minimiser", "kinds", "packed"]
    parts = wanted.groupBy(ROW).agg(F.collect_list(F.struct("first", "more", "minimiser", "kinds")).alias("parts"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.join(parts, ROW).mapInArrow(run, f"{ROW} long, key {kind}, first int, minimiser long, kinds long, packed binary")


def _windows(packed: bytes, length: int) -> list[bytes]:
    words = packed.split(b" ")
    return [b" ".join(words[k : k + length]) for k in range(len(words) - length + 1)]


def _repeats_in_buckets(packed: DataFrame, length: int) -> DataFrame:
    """Windows that an earlier document has, sorted out within buckets of whole minimisers."""

    def run(bucket: pa.Table) -> pa.Table:
        rows, firsts = bucket[ROW].to_pylist(), bucket["first"].to_pylist()
        order = [(key["none"], key["doc_id"], row) for key, row in zip(bucket["key"].to_pylist(), rows, strict=True)]
        found = []
        for k, text in enumerate(bucket["packed"]):
            found += [(window, order[k], firsts[k] + i) for i, window in enumerate(_windows(text.as_py(), length))]
        found.sort()
        gone, last = [], (None, None)
        for window, document, place in found:
            if window != last[0]:
                last = window, document
            elif document != last[1]:
                gone.append((document[2], place))
        rows, places = zip(*gone, strict=True) if gone else ((), ())
        return pa.table({ROW: pa.array(rows, pa.int64()), "first": pa.array(places, pa.int32()), "more": pa.array([0] * len(gone), pa.int32())})

    buckets = packed.count() // _TOGETHER + 1
    return packed.groupBy(F.pmod("minimiser", F.lit(buckets))).applyInArrow(run, f"{ROW} long, first int, more int")


def _repeats_one_by_one(packed: DataFrame, length: int) -> DataFrame:
    """The same for crowded minimisers, whose windows are dealt out by their own content."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, source, places = [], [], []
            for k, (text, first) in enumerate(zip(batch.column("packed"), batch.column("first").to_pylist(), strict=True)):
                found = [xxhash.xxh3_128_digest(window) for window in _windows(text.as_py(), length)]
                digests += found
                source += [k] * len(found)
                places += range(first, first + len(found))
            source = pa.array(source, pa.int64())
            columns = [*(batch.column(c).take(source) for c in (ROW, "key")), pa.array(places, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [ROW, "key", "first", "content"])

    kind = packed.schema["key"].dataType.simpleString()
    windows = freeze(packed.mapInArrow(run, f"{ROW} long, key {kind}, first int, content binary"))
    return _later_copies(windows, ["content"]).select(ROW, "first", F.lit(0).alias("more"))


def _later_copies(rows: DataFrame, content: list[str]) -> DataFrame:
    """`rows` whose content a row of an earlier document has, too."""
    document = F.struct("key", ROW)
    groups = rows.groupBy(*content).agg(F.count("*").alias("size"), F.min(document).alias("earliest"))
    return join_groups(rows, freeze(groups.where("size > 1")), content, "size").where(document > F.col("earliest"))


def repeated_windows(texts: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """`__row`, `first` and `more`: windows that an earlier document has, and how many such follow."""
    found = freeze(_find_strings(texts, length))
    whole = ["minimiser", "content"]
    earliest = F.min(F.struct("key", ROW, "first", "more")).alias("one")
    different = freeze(found.groupBy(*whole).agg(earliest).select("minimiser", f"one.{ROW}", "one.first", "one.more"))
    kinds = freeze(different.groupBy("minimiser").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    packed = freeze(_pack(texts, join_groups(different, kinds, ["minimiser"], "kinds"), length))
    return (
        _later_copies(found, whole).select(ROW, "first", "more")
        .union(_repeats_in_buckets(packed.where(F.col("kinds") <= crowded), length))
        .union(_repeats_one_by_one(packed.where(F.col("kinds") > crowded), length))
    )


def remove_repeated_windows(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH, crowded: int = CROWDED
) -> DataFrame:
    """One row per document: `__row`, `doc_id`, `kept_text` (the words that stay,
    joined by one space), `n_words`, `n_removed` and `kept_sha256`.

    Words are parted by ASCII white space and compared as they are.  Null texts
    have none.  Documents are in the order of their ids, null last; rows that
    repeat an id are in the order of the table.  Windows are judged on the texts
    as they come in, and repeats within one document stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for value, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = value.as_py().split()
                change = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid:
                    first, more = (spans.values.field(c).to_numpy() for c in ("first", "more"))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + more + length, -1)
                stay = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                sizes.append(len(words))
                removed.append(len(words) - len(stay))
                kept.append(b" ".join(words if len(stay) == len(words) else map(words.__getitem__, stay.tolist())))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("key").field("doc_id"), *columns], names)

    names = [ROW, "doc_id", "kept_text", "n_words", "n_removed", "kept_sha256"]
    texts = _texts(docs, text, doc_id)
    spans = repeated_windows(texts, length, crowded).groupBy(ROW).agg(F.collect_list(F.struct("first", "more")).alias("spans"))
    kind = texts.schema["key"].dataType["doc_id"].dataType.simpleString()
    return texts.join(spans, ROW, "left").mapInArrow(
        run, f"{ROW} long, doc_id {kind}, kept_text string, n_words long, n_removed long, kept_sha256 string"
    )
