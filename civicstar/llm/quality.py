"""Text quality by gradient-boosted trees over document statistics.

Each document is described by some twenty numbers: how varied its words are,
how much of it repeats, how much of it is punctuation, and so on.  Their values
are put into bins, and small trees are fitted to the bins' histograms, each to
what the trees before it got wrong.  Fitted trees are kept as flat arrays, so
that numpy takes whole batches of documents down a tree at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.rows import ROW, stored, with_row_id

#: Labelled documents that the trees are fitted to, at most; they are drawn by a hash of their ids.
TRAINING_ROWS = 20_000
BINS = 64
_ASCII = bytes(range(128))
_LETTERS = bytes(b for b in _ASCII if chr(b).isalpha())
_DIGITS = b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = bytes(b for b in _ASCII if b > 32 and bytes([b]) not in (_LETTERS + _DIGITS + _MARKS) and chr(b).isprintable())
N_STATISTICS = 22


def statistics(text: bytes) -> list[float]:
    """What the trees know of a text; all zero without words."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    size, n = len(text), len(words)
    of = lambda kind: 1 - len(text.translate(None, kind)) / size
    counts = Counter(words)
    often = counts.most_common(1)[0][1]
    pairs = Counter(zip(words, words[1:]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    letters = text.translate(None, _SYMBOLS + _MARKS + _DIGITS).split()
    return [
        np.log1p(n),
        float(lengths.mean()),
        float(lengths.std()),
        float(lengths.max()),
        len(counts) / n,
        len(counts) / np.sqrt(n),
        often / n,
        len(pairs) / max(1, n - 1),
        max(pairs.values(), default=0) / n,
        sum(c for c in pairs.values() if c > 1) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        of(_SYMBOLS),
        of(_MARKS),
        of(_DIGITS),
        of(_SPACE),
        of(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        of(_ASCII),
        len(lines) / n,
        len(set(lines)) / max(1, len(lines)),
        max(map(len, lines), default=0) / size,
        sum(w[-1:] in (b".", b"!", b"?") for w in words) / n,
        len(set(letters)) / max(1, len(letters)),
    ]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Trees:
    """Complete binary trees of equal depth.

    Node k of a tree sends values above `threshold` of its `feature` to node
    2k + 2, others to 2k + 1; `value` holds what each tree's last nodes add.
    """

    start: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return _sigmoid(total)


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    least_weight: float = 2.0,
    penalty: float = 1.0,
) -> Trees:
    """Fit trees to rows of statistics `x` and labels `y` (0 or 1) by logistic loss.

    Without rows, or with one label only, the score is the same for all texts.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner = 2**depth - 1
    model = Trees(float(np.log(share / (1 - share))), depth, *np.zeros((2, 0, inner)), np.zeros((0, inner + 1)))
    model.feature = model.feature.astype(np.int64)
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    # Value v lies in bin b if edges[b - 1] < v <= edges[b].
    bins = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    flat = bins + np.arange(x.shape[1]) * BINS
    features, thresholds, values = [], [], []
    total = np.full(len(y), model.start)
    for _ in range(trees):
        p = _sigmoid(total)
        gradient, weight = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first = 2**level - 1
            cells = ((node - first)[:, None] * (x.shape[1] * BINS) + flat).ravel()
            shape = (2**level, x.shape[1], BINS)
            size = int(np.prod(shape))
            g = np.bincount(cells, np.repeat(gradient, x.shape[1]), size).reshape(shape).cumsum(axis=2)
            w = np.bincount(cells, np.repeat(weight, x.shape[1]), size).reshape(shape).cumsum(axis=2)
            g_all, w_all = g[:, :, -1:], w[:, :, -1:]
            gain = g**2 / (w + penalty) + (g_all - g) ** 2 / (w_all - w + penalty) - g_all**2 / (w_all + penalty)
            gain[(w < least_weight) | (w_all - w < least_weight)] = 0
            best = gain.reshape(2**level, -1).argmax(axis=1)
            for k, at in enumerate(best):
                column, cut = divmod(int(at), BINS)
                if gain[k, column, cut] > 1e-6 and cut < len(edges[column]):
                    feature[first + k], threshold[first + k] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        g, w = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        value = -rate * g / (w + penalty)
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    model.feature, model.threshold, model.value = map(np.array, (features, thresholds, values))
    return model


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model is fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, text: str = "text", doc_id: str = "doc_id"
) -> Trees:
    """Fit trees to labelled documents (`labels`: `doc_id` and `quality`, 0 or 1).

    Documents that are held out, and labels that are null or contradict each
    other, are not used.  If more than `rows` remain, those with the lowest
    hashes of their ids are taken; only their statistics reach the driver.
    """
    usable = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .select("doc_id", "quality")
    )
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t.as_py() or b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.float64()))], names)

    names = ["doc_id", "quality", "x"]
    # At most `rows` ids and labels: small enough to send to every task.
    sample = texts.join(F.broadcast(usable), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    kind = sample.schema["doc_id"].dataType.simpleString()
    scored = sample.mapInArrow(run, f"doc_id {kind}, quality int, x array<double>")
    # Of documents that repeat an id, the one with the lowest statistics counts.
    found = scored.groupBy("doc_id").agg(F.min(F.struct("quality", "x")).alias("one")).select("one.*").toArrow()
    x = np.array(found.column("x").to_pylist(), float).reshape(-1, N_STATISTICS)
    y = found.column("quality").to_numpy().astype(float)
    order = np.lexsort([*x.T, y])  # the order of rows must not change sums
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: Trees, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: `__row`, `doc_id` and `score`, from 0 to 1; higher
    means that label 1 is likelier.  Null texts are scored as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py() or b"") for t in batch.column("text")]).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(model.score(x))], names)

    names = [ROW, "doc_id", "score"]
    rows = with_row_id(docs).select(ROW, F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"{ROW} long, doc_id {kind}, score double")


def drop_low_quality(docs: DataFrame, model: Trees, least: float = 0.5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `docs` that score `least` or more, with their columns."""
    docs = stored(docs)
    kept = score_quality(docs, model, text, doc_id).where(F.col("score") >= least).select(ROW)
    return with_row_id(docs).join(kept, ROW, "left_semi").drop(ROW)
