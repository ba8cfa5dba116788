"""Ranking documents for queries by shared words, with impact-sorted lists.

The documents are indexed in shards, each read by one task.  A shard has a list
for each query word: its documents in descending order of what the word adds to
their scores.  A query reads its lists in step, from the top, and never looks a
document up.  What it has read of a document is the lower end of its score.  The
next entry of each list that hasn't shown the document yet bounds the rest, which
gives the upper end.  Reading stops when no document that can still reach the best
has an open score.  The best of all shards are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.session import freeze

BEST = 10
#: Queries are taken in blocks of about this much text, so that tasks can hold their words.
BLOCK_BYTES = 4 << 20
#: Entries of each list that are read first; the depth then doubles.
_FIRST_READ = 64
_LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TO_TERMS = bytes(b if b in _LETTERS else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TO_TERMS).split()


def best_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], documents: int, best: int = BEST
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the `best` documents with a score above 0, highest
    first, equal ones by number.

    Each list holds document numbers and what they gain, in descending order of the gain.
    """
    lower = np.zeros(documents, np.int64)
    read, depth = 0, _FIRST_READ
    while True:
        rest, shown = 0, np.zeros(documents, np.int64)
        for places, gains in lists:
            lower[places[read:depth]] += gains[read:depth]
            if depth < len(gains):
                rest += int(gains[depth])
                shown[places[:depth]] += gains[depth]
        upper = lower + (rest - shown)
        least = np.partition(lower, -best)[-best] if documents > best else 0
        if not np.any((upper > lower) & (upper >= least)):
            break
        read, depth = depth, 2 * depth
    found = np.flatnonzero(lower >= max(least, 1))
    found = found[np.argsort(-lower[found], kind="stable")][:best]
    return found, lower[found]


def _index(docs: DataFrame, numbers: dict[bytes, int], text: str, doc_id: str) -> DataFrame:
    """`doc_id`, `size` in terms, and the numbers and counts of query terms in each document."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column("text"):
                words = terms_of(value.as_py() or b"")
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [pa.array(sizes, pa.int64()), *(pa.array(x, pa.list_(t)) for x, t in ((terms, pa.int32()), (counts, pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, size long, terms array<int>, counts array<long>")


def _rank_block(docs: DataFrame, queries: pa.Table, text: str, doc_id: str, best: int) -> DataFrame:
    """The best documents of every shard for each row of `queries` (`item_id`, `text`)."""
    wanted = [Counter(terms_of(t.as_py() or b"")) for t in queries["text"]]
    numbers = {term: k for k, term in enumerate(dict.fromkeys(t for w in wanted for t in w))}
    index = freeze(_index(docs, numbers, text, doc_id))
    total, length = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(k, 0) + 1))) for k in range(len(numbers))], np.int64)
    plans = [[(numbers[t], times) for t, times in w.items()] for w in wanted]
    ids = queries["item_id"].combine_chunks()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch.take(pc.sort_indices(batch.column("doc_id"), null_placement="at_end"))
            terms = shard.column("terms").flatten().to_numpy()
            counts = shard.column("counts").flatten().to_numpy()
            place = np.repeat(np.arange(len(shard)), pc.list_value_length(shard.column("terms")).to_numpy())
            norms = np.array([25 + 75 * n * total // max(length, 1) for n in shard.column("size").to_pylist()], np.int64)
            gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[place]))
            order = np.lexsort((-gains, terms))
            place, gains = place[order], gains[order]
            starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            query, found, scores = [], [], []
            for k, plan in enumerate(plans):
                spans = ((slice(starts[t], starts[t + 1]), times) for t, times in plan)
                documents, score = best_documents([(place[s], gains[s] * times) for s, times in spans], len(shard), best)
                query.append(np.full(len(documents), k, np.int32))
                found.append(documents)
                scores.append(score)
            if plans:
                query = pa.array(np.concatenate(query))
                columns = [query, ids.take(query), shard.column("doc_id").take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))]
                yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    kinds = [index.schema["doc_id"].dataType.simpleString(), "string" if pa.types.is_string(ids.type) else "long"]
    ranked = index.mapInArrow(run, f"query int, item_id {kinds[1]}, doc_id {kinds[0]}, score long")
    by_score = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return ranked.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    query_text: str = "text",
    query_id: str = "item_id",
    best: int = BEST,
) -> DataFrame:
    """`item_id`, `rank` from 1, `doc_id` and `score` of the `best` documents for
    each query: those that share a term with it, highest score first, equal
    scores by ascending id, null ids last.

    A term adds its weight (higher for terms that few documents hold) times a
    share that grows with its count in the document and falls with the
    document's length; a term that a query repeats adds as often.  Null texts
    hold no terms.  Rows of `queries` that repeat id and text count once; an id
    with several texts gets a ranking for each.  Ids of queries are text or
    whole numbers.
    """
    plain = queries.select(F.col(query_id).alias("item_id"), F.col(query_text).cast("binary").alias("text")).distinct()
    if plain.schema["item_id"].dataType.simpleString() != "string":
        plain = plain.withColumn("item_id", F.col("item_id").cast("long"))
    size = plain.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    ranked = None
    for k in range(blocks):
        block = plain.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        part = _rank_block(docs, block, text, doc_id, best)
        ranked = part if ranked is None else ranked.union(part)
    return ranked
