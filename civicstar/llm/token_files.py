"""Token files: the ids of a corpus as compressed bit planes.

Documents are sorted by id over all partitions and encoded.  Blocks of a fixed
number of ids are transposed into byte planes (all lowest bytes, then all
second ones, and so on) and each plane is compressed with zstandard: the upper
planes are mostly zero and the lower ones more regular than whole ids.

A token file is a Parquet folder.  Each row is a chunk of whole documents:
`part` and `first` (ids before it in this part) say where it belongs, `doc_ids`
and `lengths` index its documents, and `planes` holds the planes of its blocks
one after another.  So chunks can be read in any order and by any task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_IDS = 16384
#: A chunk is closed at the first document end after this many ids.
CHUNK_IDS = 1 << 18
PLANES = 4
#: Words whose ids a worker remembers; beyond that it starts afresh.
_REMEMBERED = 700_000
#: Marks that are tokens of their own behind a word of letters.  An apostrophe is not one.
_MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Bytes of text whose new words are tokenized together.
_TOGETHER = 8 << 20


class WordTokenizer:
    """A tokenizer that drops white space, run once for each distinct word.

    Such a tokenizer never joins what white space parts, so the ids of a text
    are those of its words.  Marks after a word of letters are tokens of their
    own, and case is ignored, so fewer spellings have to be tokenized.
    """

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        #: True for tokens that end a word.
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        #: Ids of words seen before, as little-endian 32-bit integers.
        self.known: dict[bytes, bytes] = {}
        sample = "Two words,  1.\nthree\tand FOUR!"
        expected = self.tokenizer.encode(sample, add_special_tokens=False).ids
        if np.frombuffer(self.encode(sample.encode()), "<u4").tolist() != expected:
            raise ValueError("The tokenizer keeps white space or case; its ids can't be put together from words")

    def _look_up(self, words: Iterable[bytes]) -> None:
        """Tokenize new words: those of letters together, as one text whose
        tokens tell where words end, all others one by one."""
        letters, others = [], []
        for word in words:
            text = word.decode()
            (letters if text.isalpha() else others).append(text)
        for some in batched(letters, 10_000):
            found = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
            if len(ends) != len(some):  # lower case can part a word, as that of a dotted capital I
                others += some
                continue
            data = ids.tobytes()
            for word, a, b in zip(some, [0, *ends], ends):
                self.known[word.encode()] = data[4 * a : 4 * b]
        for some in batched(others, 10_000):
            found = self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
            for word, one in zip(some, found, strict=True):
                self.known[word.encode()] = np.array(one.ids, "<u4").tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Make sure that the ids of all `words` are known."""
        known = self.known
        parts, new = [], set()
        for word in words:
            stem = word.rstrip(_MARKS)
            if stem.isalpha() or (stem and not stem.isascii() and stem.decode().isalpha()):
                lower = stem.lower()
                if lower != word:
                    tail = word[len(stem) :]
                    parts.append((word, lower, tail))
                    if tail and tail not in known:
                        new.add(tail)
                if lower not in known:
                    new.add(lower)
            else:
                new.add(word)
        self._look_up(new)
        for word, stem, tail in parts:
            known[word] = known[stem] + known[tail] if tail else known[stem]

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers.  New words of
        several texts are tokenized together."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= _TOGETHER:
                yield from self._ids(some)
                some, size = [], 0
        yield from self._ids(some)

    def _ids(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        # Arrow splits the texts and numbers their distinct words; only those are looked up here.
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        self.learn({word for word in distinct if word not in self.known})
        ids = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(numbered.indices)
        _, starts, data = ids.buffers()
        if data is None:
            yield from (b"" for _ in texts)
            return
        ends = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        yield from (data[a:b].to_pybytes() for a, b in pairwise(ends))

    def encode(self, text: bytes) -> bytes:
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(definition)


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed planes of all blocks of 32-bit ids; the last block may be shorter."""
    compress = zstandard.ZstdCompressor(level=1).compress
    every = np.frombuffer(ids, np.uint8).reshape(-1, PLANES)
    blocks = (every[i : i + BLOCK_IDS] for i in range(0, len(every), BLOCK_IDS))
    return [compress(plane.tobytes()) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that `to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = batched((np.frombuffer(expand(p), np.uint8) for p in planes), PLANES)
    return b"".join(np.stack(block, axis=1).tobytes() for block in blocks)


def write_token_file(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Encode every text, append `end_id` to it, and write all ids to `path`
    in ascending order of `doc_id`, null first.  Ids are text or whole numbers;
    other numbers lose their fraction.

    Null texts hold the end id only.  `tokenizer_path` is a definition for the
    tokenizers library that drops white space and ignores case; it is read
    once, where the job is started.
    """
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(definition.value)
        part, first, keys, found, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            texts = own.encode_all(value.as_py() or b"" for value in batch.column("text"))
            for key, ids in zip(batch.column("doc_id"), texts, strict=True):
                keys.append(key.as_py())
                found.append(ids + end)
                size += len(found[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk(part, first, keys, found)
                    first, keys, found, size = first + size, [], [], 0
        if keys:
            yield chunk(part, first, keys, found)

    def chunk(part: int, first: int, keys: list, found: list[bytes]) -> pa.RecordBatch:
        lengths = [len(x) // 4 for x in found]
        columns = [[part], [first], [sum(lengths)], [keys], [lengths], [to_planes(b"".join(found))]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = pa.array([], pa.int64()).type if rows.schema["doc_id"].dataType.simpleString() != "string" else pa.string()
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.binary())]
    names = ["part", "first", "n_ids", "doc_ids", "lengths", "planes"]
    key = "string" if kind == pa.string() else "long"
    # The text's hash parts rows that repeat an id.
    order = ["doc_id", F.xxhash64("text")]
    (
        rows.withColumn("doc_id", F.col("doc_id").cast(key))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            run,
            f"part int, first long, n_ids long, doc_ids array<{key}>, lengths array<long>, planes array<binary>",
        )
        .write.option("compression", "none")
        .parquet(path)
    )


def _starts(file: DataFrame) -> DataFrame:
    """`part` and the number of ids in all parts before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = file.groupBy("part").agg(F.sum("n_ids").alias("size"))
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))


def read_token_file(file: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per document of a token file: `doc_id`, `start` (ids of all
    documents before it), `n_tokens`, `ids_crc32` (checksum of the ids as
    little-endian 32-bit integers) and, if wanted, the `ids`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                lengths = batch.column("lengths")[k].values
                ends = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
                data = from_planes(batch.column("planes")[k].as_py())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
                columns = [
                    pa.array(np.full(len(lengths), batch.column("part")[k].as_py(), np.int32)),
                    batch.column("doc_ids")[k].values,
                    pa.array(ends[:-1] + batch.column("first")[k].as_py()),
                    lengths,
                    pa.array(sums, "int64"),
                ]
                if with_ids:
                    ids = pa.array(np.frombuffer(data, "<i4"))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "doc_id", "within", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    key = file.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, doc_id {key}, within long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    documents = file.mapInArrow(run, schema).join(_starts(file), "part")
    start = (F.col("part_start") + F.col("within")).alias("start")
    return documents.select("doc_id", start, *names[3:])
