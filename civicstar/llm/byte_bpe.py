"""Byte-level BPE encoding and decoding with a rank queue.

Pairs that can merge wait in buckets, one for each merge rank, as positions in
a linked list of tokens.  A two-level bitmap marks the buckets in use, so the
lowest rank is found by looking for the first set bit.  Merging a pair leaves
outdated positions behind; they are skipped when their turn comes.  The time
grows almost in proportion to the length, however long a single piece is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from civicstar.llm.rows import ROW, with_row_id

#: Splits text into the pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LEAF = 256
#: Pieces whose ids a worker remembers; beyond that it starts afresh.
_REMEMBERED = 700_000
#: Characters of text whose new pieces are merged together.
_TOGETHER = 1 << 18
#: Documents that a worker holds the ids of at a time.  Workers live on after
#: their task and keep the memory that it took.
_ROWS = 256


class RankQueue:
    """Buckets of positions by merge rank, and a bitmap of the buckets in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.leaves: dict[int, int] = {}
        self.used = 0

    def put(self, rank: int, positions: list[int]) -> None:
        """Add positions to a bucket."""
        if rank in self.buckets:
            self.buckets[rank] += positions
            return
        self.buckets[rank] = positions
        leaf, bit = divmod(rank, _LEAF)
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << bit
        self.used |= 1 << leaf

    def take(self) -> tuple[int, list[int]]:
        """Remove the bucket of the lowest rank; its positions from left to right."""
        leaf = (self.used & -self.used).bit_length() - 1
        bits = self.leaves[leaf]
        first = bits & -bits
        self.leaves[leaf] = bits ^ first
        if bits == first:
            self.used ^= 1 << leaf
        rank = leaf * _LEAF + first.bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class Merger:
    """Merges byte pairs of many pieces at once, all in one linked list."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pairs = np.full(65536, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank

    def token_ids(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; a piece that is a token stays whole."""
        data, find = b"".join(pieces), self.ranks.get
        size = len(data)
        # Token i covers data[i : after[i]]; waiting[i] is the rank at which it merges with the next.
        after, before = list(range(1, size + 2)), list(range(-1, size))
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        ranks = np.append(self.pairs[codes[:-1] << 8 | codes[1:]], -1)
        bounds = np.cumsum([0, *map(len, pieces)])
        ranks[bounds[1:] - 1] = -1
        edge = np.zeros(size + 1, bool)
        edge[bounds] = True
        edge, waiting, queue = edge.tolist(), ranks.tolist(), RankQueue()
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        for group in np.split(order, np.flatnonzero(np.diff(ranks[order])) + 1) if len(order) else []:
            queue.put(int(ranks[group[0]]), group.tolist())
        buckets, put = queue.buckets, queue.put
        while queue.used:
            rank, positions = queue.take()
            for n, i in enumerate(positions):
                if waiting[i] != rank:
                    continue  # outdated
                gone = after[i]
                end = after[i] = after[gone]
                waiting[gone] = -1
                before[end] = i
                lowest = rank
                if edge[end]:
                    waiting[i] = -1
                else:
                    new = waiting[i] = find(data[i : after[end]], -1)
                    if new >= 0:
                        lowest = min(lowest, new)
                        if new in buckets:
                            buckets[new].append(i)
                        else:
                            put(new, [i])
                if not edge[i]:
                    left = before[i]
                    new = waiting[left] = find(data[left:end], -1)
                    if new >= 0:
                        lowest = min(lowest, new)
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            put(new, [left])
                if lowest < rank:
                    # A lower rank turned up: it comes before what is left of this bucket.
                    put(rank, positions[n + 1 :])
                    break
        ids, i = [], 0
        for end in bounds[1:].tolist():
            own = []
            while i < end:
                own.append(self.ranks[data[i : after[i]]])
                i = after[i]
            ids.append(own)
        return ids


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> dict[int, bytes]:
    """The bytes of each token; all that decoding needs."""
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in lines}


class Encoding:
    """Encodes and decodes by the ranks of a vocabulary file."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT) -> None:
        self.tokens = vocabulary(ranks_file)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.split = regex.compile(pattern).findall
        self.merger = Merger(self.ranks)
        #: Ids of pieces seen before, as little-endian 32-bit integers.
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Make sure that the ids of all `pieces` are known."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new, merged = [p for p in pieces if p not in self.known], []
        for piece in new:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                merged.append((piece, data))
        if merged:
            for (piece, _), ids in zip(merged, self.merger.token_ids([m[1] for m in merged]), strict=True):
                self.known[piece] = np.array(ids, "<u4").tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; none for null.  New pieces of several texts are merged together."""
        split, size = [], 0
        for text in texts:
            split.append(self.split(text or ""))
            size += len(text or "")
            if size >= _TOGETHER:
                yield from self._ids(split)
                split, size = [], 0
        yield from self._ids(split)

    def _ids(self, split: list[list[str]]) -> Iterator[np.ndarray]:
        self._learn(set().union(*split))
        for pieces in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoding(ranks_file: bytes, pattern: str = SPLIT) -> Encoding:
    """One encoding per worker process."""
    return Encoding(ranks_file, pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """`docs` with `n_tokens` and `ids`, the tokens of the whole text.

    Null texts have no tokens.  Columns of these names are replaced.
    The vocabulary file is read once, where the job is started.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))
    kept = [f.name for f in docs.schema.fields if f.name not in ("n_tokens", "ids")]
    # The text is only sent a second time if it is not among the columns that stay.
    source, more = (text, []) if text in kept else ("__text", [F.col(text).alias("__text")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks.value)
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            found = list(own.encode_all(t.as_py() for t in batch.column(source)))
            counts = np.array([len(x) for x in found], np.int64)
            flat = np.concatenate(found).view(np.int32)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            arrays = [*batch.columns[: len(kept)], pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = [*kept, "n_tokens", "ids"]
    rows = docs.select(*(f"`{name}`" for name in kept))
    schema = rows.schema.add("n_tokens", "long").add("ids", ArrayType(IntegerType()))
    return docs.select(*(f"`{name}`" for name in kept), *more).mapInArrow(run, schema)


def decode_documents(tokens: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """`tokens` with the bytes of the ids as `output`; null ids decode to nothing."""
    ranks = tokens.sparkSession.sparkContext.broadcast(_read(ranks_path))

    @F.arrow_udf("binary")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = vocabulary(ranks.value).__getitem__
        for column in (c.slice(at, _ROWS) for c in columns for at in range(0, len(c), _ROWS)):
            pieces = map(token, column.flatten().to_numpy(zero_copy_only=False).tolist())
            counts = pc.list_value_length(column).fill_null(0).to_pylist()
            yield pa.array([b"".join(islice(pieces, n)) for n in counts], pa.binary())

    return tokens.withColumn(output, decoded(F.col(ids)))


def encoding_digests(docs: DataFrame, ranks_path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode and decode every text and return digests of both: `__row`,
    `doc_id`, `n_tokens`, `ids_sha256` (of the decimal ids, joined by commas)
    and `decoded_sha256`.

    They show whether two runs agree, and whether decoding gives back the
    text, without storing either.  Null texts count as empty.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks.value)
        decimal = [str(i).encode() for i in range(max(own.tokens, default=-1) + 1)]
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for found in own.encode_all(t.as_py() for t in batch.column("text")):
                ids = found.tolist()
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest())
                decoded_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            arrays = [*batch.columns[:2], pa.array(counts, "int64"), pa.array(ids_sha, "string"), pa.array(decoded_sha, "string")]
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = [ROW, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = with_row_id(docs).select(ROW, F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"{ROW} long, doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
