"""How text filters interact, in every order in which they can be applied.

A document is removed by the first filter that it fails, so what a filter
removes depends on the filters before it.  All orders are ranked as in a
dictionary.  Orders that begin alike have successive ranks; so the orders that
remove a document at one step form a few intervals, which depend only on the set
of filters that it fails.  Documents are counted by that set.  Each count is
added where an interval begins and taken off where it ends; running sums over the
ranks then give the removals of every order at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.session import freeze

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Bit of the filter that removes texts seen before; the others look at one text.
_SEEN_BEFORE = 1 << 4
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPECIAL = b"#$%&*|"
#: Bytes that continue a character in UTF-8.
_CONTINUED = bytes(range(0x80, 0xC0))


def failures(text: bytes) -> int:
    """The filters that one text fails, as bits.

    1: under 200 words; 2: fewer distinct words than half of all; 4: more than
    2% of the characters are capitals A-Z; 8: holds one of ``#$%&*|``.
    """
    words = text.split()
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        + 2 * (2 * len(set(words)) < len(words))
        + 4 * (100 * capitals > 2 * characters)
        + 8 * (len(text.translate(None, _SPECIAL)) < len(text))
    )


@lru_cache(maxsize=None)
def removals(failed: int, filters: int) -> tuple[tuple[int, int, int], ...]:
    """Step (from 0), first rank and end rank of the orders that remove, at that
    step, a document which fails the filters in the bits of `failed`."""
    found = []

    def extend(left: tuple[int, ...], step: int, rank: int) -> None:
        for place, chosen in enumerate(left):
            size = factorial(len(left) - 1)
            start = rank + place * size
            if failed >> chosen & 1:
                found.append((step, start, start + size))
            else:
                extend(left[:place] + left[place + 1 :], step + 1, start)

    extend(tuple(range(filters)), 0, 0)
    return tuple(found)


def audit_orders(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter removes at each step of each order, per part.

    `counts` has the columns `part`, `failed` (filters as bits), `documents`,
    `good` and `toxic`, with one row for each part and set of failed filters.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = len(filters)
    chosen = np.array(list(permutations(range(steps)))).T  # the filter at each step and rank

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        change = np.zeros((steps, len(orders) + 1, 3), np.int64)
        numbers = rows[["documents", "good", "toxic"]].to_numpy(np.int64)
        failed = rows["failed"].to_numpy()
        for bits, row in zip(failed.tolist(), numbers, strict=True):
            for step, start, end in removals(bits, steps):
                change[step, start] += row
                change[step, end] -= row
        gone = change.cumsum(axis=1)[:, :-1]
        removed = gone[..., 0]
        failing = np.array([numbers[failed >> k & 1 == 1, 0].sum() for k in range(steps)])
        alone = np.array([numbers[failed == 1 << k, 0].sum() for k in range(steps)])
        total = np.array([removed[chosen == k].sum() for k in range(steps)])
        columns = {
            "part": rows["part"].iloc[0],
            "filter_order": np.tile(orders, steps),
            "step": np.repeat(np.arange(1, steps + 1), len(orders)),
            "kept": (numbers[:, 0].sum() - removed.cumsum(axis=0)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[chosen] - removed).ravel(),
            "unique_fails": alone[chosen].ravel(),
            "good_lost": gone[..., 1].ravel(),
            "toxic_lost": gone[..., 2].ravel(),
            "shapley": total[chosen].ravel(),
        }
        return pd.DataFrame(columns)

    return counts.groupBy("part").applyInPandas(
        run,
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )


def _text_failures(docs: DataFrame, text: str, part: str, doc_id: str) -> DataFrame:
    """`doc_id`, `part`, `failed` and the text's `digest` for each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch.column("text"):
                data = value.as_py()
                failed.append(failures(data))
                digests.append(hashlib.sha256(data).digest())
            columns = [*batch.columns[:2], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "digest"])

    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, part string, failed int, digest binary")


def audit_filters(
    docs: DataFrame, labels: DataFrame, text: str = "text", part: str = "source", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per part, order of the five filters and step: `kept` documents
    after it, those `removed` by it, `redundant` ones that fail its filter but
    went earlier, `unique_fails` (fail its filter only), `good_lost` and
    `toxic_lost` (removed ones labelled so), and `shapley`, what its filter
    removes over all orders.

    Filters A to D are those of `failures`; E removes texts that a smaller id
    has.  Null texts count as empty, null parts as the empty string.  Null ids
    come last and have no labels; of equal texts whose ids are equal too, one
    passes E.  A label counts if any row of `labels` for the id holds it.  No
    documents give no rows.
    """
    rows = freeze(_text_failures(docs, text, part, doc_id))
    # All texts count as seen before; then the first of each text is put right.
    # So no text's documents have to meet in one task.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "part", "failed")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.doc_id", "first.part", "first.failed")
    seen = F.col("failed").bitwiseOR(F.lit(_SEEN_BEFORE)).alias("failed")
    number = lambda n: F.lit(n).cast("long").alias("n")
    changes = freeze(
        rows.select("doc_id", "part", seen, number(1))
        .union(firsts.select("doc_id", "part", seen, number(-1)))
        .union(firsts.select("doc_id", "part", "failed", number(1)))
    )
    marks = labels.groupBy(F.col("doc_id")).agg(
        *(F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic")))
    )
    everyone = changes.select("part", "failed", F.col("n").alias("documents"), number(0).alias("good"), number(0).alias("toxic"))
    # An inner join leaves out null ids before it shuffles.
    marked = changes.join(marks, "doc_id").select(
        "part", "failed", number(0).alias("documents"), (F.col("n") * F.col("good")).alias("good"), (F.col("n") * F.col("toxic")).alias("toxic")
    )
    names = ("documents", "good", "toxic")
    return audit_orders(everyone.union(marked).groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in names)))
