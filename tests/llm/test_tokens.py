"""Tokenizers against their libraries, token files as a round trip, and the
quality classifier on held-out documents."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicstar.llm import byte_bpe, quality, token_files
from civicstar.session import freeze, work_path
from tests.llm.samples import documents, odd_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def noise(count: int) -> list[str]:
    """Random texts of characters that split patterns treat differently."""
    rng = random.Random(2)
    alphabet = "abcAB  \n\t'’sté１9٣\x1c\x1f 　!?.,<|>Σς\U0001f600́"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 120))) for _ in range(count)]


def test_byte_bpe_matches_the_library():
    with open(RANKS, "rb") as file:
        own = byte_bpe.Encoding(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    texts = [*noise(400), "a" * 5000, "abcabd" * 3000, " " * 999, "<|endoftext|>", "don't WE'LL"]
    for text, ids in zip(texts, own.encode_all(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids.tolist()) == text.encode()


def test_lower_ranks_that_appear_late_go_first():
    # After x and y merge, "axy" (rank 4) must go before the second "xy" (rank 5).
    tokens = [b"a", b"x", b"y", b"b", b"axy", b"xy", b"yb", b"xyax"]
    ranks = {t: r for r, t in enumerate(tokens)}
    library = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks | {bytes([b]): 100 + b for b in range(256) if bytes([b]) not in ranks}, special_tokens={})
    merger = byte_bpe.Merger(library._mergeable_ranks)
    for piece in ("axyxyb", "xyaxyxy", "axyaxyb", "yxyxaxy"):
        assert merger.token_ids([piece.encode()])[0] == library.encode_ordinary(piece)


def test_encoded_documents(spark):
    rows = odd_texts()
    docs = documents(spark, rows)
    encoded = byte_bpe.encode_documents(docs.withColumn("ids", F.lit(1)), RANKS)
    assert encoded.columns == [*docs.columns, "n_tokens", "ids"]
    for r in byte_bpe.decode_documents(encoded, RANKS).collect():
        assert bytes(r.decoded) == (r.text or "").encode() and r.n_tokens == len(r.ids)
    digests = {(r.doc_id, r.decoded_sha256) for r in byte_bpe.encoding_digests(docs, RANKS).collect()}
    assert digests == {(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    assert byte_bpe.encode_documents(docs.where("doc_id < 0"), RANKS).count() == 0


def test_documents_are_encoded_in_small_lots(spark):
    rows = [(i, None if i % 7 == 0 else f"made-up text {i} " * (i % 5)) for i in range(2 * byte_bpe._ROWS + 3)]
    docs = freeze(documents(spark, rows).coalesce(1))
    encoded = byte_bpe.encode_documents(docs, RANKS)
    # Workers get each text once, as the column that stays.
    assert "__text" not in encoded._jdf.queryExecution().toString()
    # A null among the ids shifts none of its neighbours.
    ids = F.when(F.col("doc_id") % 3 > 0, F.col("ids"))
    got = byte_bpe.decode_documents(encoded.withColumn("ids", ids), RANKS).select("doc_id", "n_tokens", "decoded").collect()
    want = {i: (t or "").encode() for i, t in rows}
    assert len(got) == len(rows)
    assert all(bytes(r.decoded) == (want[r.doc_id] if r.doc_id % 3 else b"") for r in got)
    assert all((r.n_tokens > 0) == (want[r.doc_id] != b"") for r in got)
    other = byte_bpe.encode_documents(docs.withColumn("ids", F.col("text")), RANKS, text="ids")
    assert other.agg(F.sum("n_tokens")).first()[0] == sum(r.n_tokens for r in got)


def test_word_tokenizer_matches_the_library():
    with open(WORDS, "rb") as file:
        own = token_files.WordTokenizer(file.read())
    library = Tokenizer.from_file(WORDS)
    for text in [*noise(400), "A.,b x. X, x.. 1.", "<|endoftext|>. <|ENDOFTEXT|> a<|startoftext|>b,", "İI ΑΣ. ΑΣ"]:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_planes_give_back_the_ids():
    for size in (0, 1, token_files.BLOCK_IDS, 3 * token_files.BLOCK_IDS + 17):
        ids = np.random.default_rng(size).integers(0, 2**32, size).astype("<u4").tobytes()
        assert token_files.from_planes(token_files.to_planes(ids)) == ids


def test_token_file(spark):
    rows = odd_texts()
    path = work_path(spark, "tokens")
    token_files.write_token_file(documents(spark, rows), path, WORDS, end_id=1)
    got = sorted(token_files.read_token_file(spark.read.parquet(path)).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(WORDS)
    want = sorted((i is not None, i or 0, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in got) == want
    keys = [(r.doc_id is not None, r.doc_id or 0) for r in got]
    assert keys == sorted(keys)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    empty = work_path(spark, "tokens")
    token_files.write_token_file(documents(spark, rows).where("doc_id < 0"), empty, WORDS, end_id=1)
    assert token_files.read_token_file(spark.read.parquet(empty)).count() == 0


def test_trees_learn_what_one_cut_cannot():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    model = quality.fit_trees(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.95
    for labels in (np.zeros(0), np.ones(9)):
        constant = quality.fit_trees(np.zeros((len(labels), 3)), labels).score(x)
        assert len(np.unique(constant)) == 1 and 0.5 <= constant[0] < 1


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).join(labels, "doc_id")
    unseen = scored.where(quality.held_out(F.col("doc_id"))).collect()
    assert len(unseen) > 100
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in unseen]) > 0.95
    odd = documents(spark, odd_texts())
    scores = quality.score_quality(odd, model).collect()
    assert len(scores) == odd.count() and all(0 <= r.score <= 1 for r in scores)
    kept = quality.drop_low_quality(odd, model)
    assert kept.columns == odd.columns
    assert quality.score_quality(freeze(odd.where("doc_id < 0")), model).count() == 0
