"""Near duplicates by SimHash, with pigeonring filtering.

Fingerprints that differ in at most `d` of 64 bits are linked.  The bits form a
ring of d + 1 segments.  If two fingerprints differ in d bits or fewer, then a
chain of consecutive segments starts somewhere on the ring whose first k
segments differ in at most k * d / (d + 1) bits together, for every k.  So the
first segment is equal and the second differs in one bit at most, which leaves
one of its halves equal: fingerprints only meet if they agree in both.  The
rest of the chain is tested before all bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.operators.components import connected_components
from civicstar.llm.rows import ROW, stored, with_row_id
from civicstar.session import freeze

_SEED = 42
#: Most fingerprints that are compared in one group; larger ones are dealt out in pairs of parts.
GROUP_ROWS = 16384


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    of fewer words than `width` is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    spans = zip([0, *ends], ends[width - 1 :] or ends[-1:])
    hashes = np.fromiter((digest(joined[a : b - 1], _SEED) for a, b in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, width: int, text: str, doc_id: str) -> DataFrame:
    """`__row`, `doc_id` and `fingerprint` (as a signed long) per document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", width) for t in batch.column("text")]
            values = pa.array(np.array(found, "<u8").view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], names)

    rows = with_row_id(docs).select(
        ROW, F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
    )
    names = [ROW, "doc_id", "fingerprint"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"{ROW} long, doc_id {kind}, fingerprint long")


def segment_starts(bits: int) -> list[int]:
    """First bit of each segment of the ring, and 64."""
    return [64 * k // (bits + 1) for k in range(bits + 2)]


def _turn(value: Column, by: int) -> Column:
    """Rotate a long so that bit `by` comes first."""
    return F.shiftrightunsigned(value, by).bitwiseOR(F.shiftleft(value, 64 - by)) if by else value


def _meeting_keys(bits: int) -> Column:
    """Keys (`chain`, `key`) of which two fingerprints share one if a chain can
    start between them: a segment with one half of the next.

    Chains 2k and 2k + 1 start at segment k.
    """
    keys, starts = [], segment_starts(bits)
    widths = [b - a for a, b in zip(starts, starts[1:])]
    for k, width in enumerate(widths):
        ring, after = _turn(F.col("fingerprint"), starts[k]), widths[(k + 1) % len(widths)]
        segment, half = (1 << width) - 1, (1 << after // 2) - 1
        rest = ((1 << after) - 1) ^ half
        for n, mask in enumerate((half, rest)):
            kept = np.uint64(segment | mask << width).view(np.int64)
            keys.append(F.struct(F.lit(2 * k + n).alias("chain"), ring.bitwiseAND(F.lit(int(kept))).alias("key")))
    return F.array(*keys)


def chain_links(
    chain: np.ndarray, value: np.ndarray, group: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group which `bits` or fewer bits connect.

    Rows are sorted by `group`.  Returns pairs of row numbers, one for each row
    that is not the first of its component, so a dense group gives no more
    links than it has rows.
    """
    starts = np.array(segment_starts(bits))
    begin = starts[chain // 2].astype(np.uint64)
    widths = np.diff(starts)
    label = np.arange(len(value))
    left, step = np.arange(len(value) - 1), 0
    while len(left):
        step += 1
        left = left[left + step < len(value)]
        left = left[group[left] == group[left + step]]
        near = left[label[left] != label[left + step]]
        differ = value[near] ^ value[near + step]
        turn = begin[near]
        differ = (differ >> turn) | (differ << ((np.uint64(64) - turn) % np.uint64(64)))
        for k in range(1, bits + 1):
            # Segment widths differ by one bit at most; the narrower chain is always safe.
            first = np.uint64((1 << int(widths.min()) * k) - 1)
            fits = np.bitwise_count(differ & first) <= k * bits // (bits + 1)
            near, differ = near[fits], differ[fits]
        near = near[np.bitwise_count(differ) <= bits]
        if len(near):
            join(label, near, near + step)
    rows = np.flatnonzero(label != np.arange(len(label)))
    return rows, label[rows]


def join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label of their component, in place."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label[:] = label[label]


def link_fingerprints(fingerprints: DataFrame, bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints at most `bits` bits apart.

    `fingerprints` is a stored table of distinct values.  Fingerprints with a
    common key are compared in one task.  A key with more than `group_rows` of
    them is split into parts, and each pair of parts compared by itself.
    """
    if bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    group = ["chain", "key", "i", "j"]
    keyed = fingerprints.select("fingerprint", F.inline(_meeting_keys(bits)))
    shared = keyed.groupBy("chain", "key").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / (group_rows // 2)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    dealt = (
        keyed.join(shared, ["chain", "key"])
        .withColumn("parts", F.when(F.col("rows") > group_rows, parts).otherwise(1))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(*group[:2], F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            rest = rows if rest is None else np.concatenate([rest, rows])
            # The last group may go on in the next batch.
            whole = np.flatnonzero((rest[:, :4] != rest[-1, :4]).any(axis=1))
            cut = whole[-1] + 1 if len(whole) else 0
            if cut:
                yield links(rest[:cut])
                rest = rest[cut:]
        if rest is not None and len(rest):
            yield links(rest)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = (rows[1:, :4] != rows[:-1, :4]).any(axis=1)
        number = np.concatenate([[0], np.cumsum(new)])
        values = np.ascontiguousarray(rows[:, 4])
        a, b = chain_links(rows[:, 0], values.view(np.uint64), number, bits)
        return pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    together = dealt.repartition(*group).sortWithinPartitions(*group)
    return together.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """One row per document: `__row`, `doc_id`, `fingerprint` (16 hexadecimal
    digits), `component_id`, the smallest id its links reach, and `kept`, true
    for one row of each component: that with the smallest id.

    Null and wordless texts have fingerprint 0 and are linked like others.
    """
    rows = freeze(with_fingerprints(docs, shingle_words, text, doc_id))
    # Null ids come last, so that a component has an id if any of its rows has.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first")
    distinct = freeze(rows.groupBy("fingerprint").agg(first))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first").alias("head"))
    found = rooted.join(components, "root").select("fingerprint", "head")
    return rows.join(found, "fingerprint").select(
        ROW,
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        (F.col(ROW) == F.col(f"head.{ROW}")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, with their columns."""
    docs = stored(docs)
    kept = near_duplicates(docs, text=text, doc_id=doc_id).where("kept").select(ROW)
    return with_row_id(docs).join(kept, ROW, "left_semi").drop(ROW)
