"""Repeated passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from civicstar.llm import repeated_passages as passages
from civicstar.session import freeze
from tests.llm.samples import documents, odd_texts


def plainly(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        found.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


def test_sliding_minimum():
    values = np.random.default_rng(0).integers(0, 99, 57, np.uint64)
    for width in (1, 2, 7, 57):
        want = [values[i : i + width].min() for i in range(len(values) - width + 1)]
        assert passages.sliding_minimum(values, width).tolist() == want


@pytest.mark.parametrize("length", [2, 9, 100, 400])
def test_repeats_are_those_of_all_windows(spark, length):
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = letters(3 * length)
    rows = [(i, t) for i, t in odd_texts() if len(t or "") < 2000]
    for i in range(40):  # parts of one passage, begun and ended anywhere
        a, b = sorted(rng.sample(range(3 * length + 1), 2))
        rows.append((500 + i, letters(rng.randint(0, length)) + passage[a:b] + letters(rng.randint(0, length))))
    rows += [(600, "x" * 3 * length), (601, "ab" * length), (602, letters(length)), (603, passage * 2)]
    got = passages.remove_repeated_passages(documents(spark, rows), length=length).collect()
    want = Counter((i, *w) for (i, _), w in zip(rows, plainly([t for _, t in rows], length)))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want


def test_long_texts_and_no_texts(spark):
    docs = documents(spark, odd_texts())
    removed = {r.doc_id: r.n_removed / max(1, r.n_bytes) for r in passages.remove_repeated_passages(docs).collect()}
    assert removed[90] == removed[91] == 1 and 0.99 < removed[92] < 1
    assert passages.remove_repeated_passages(freeze(docs.where("doc_id < 0"))).count() == 0
