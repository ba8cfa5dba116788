"""Repeated word windows against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from civicstar.llm import repeated_windows, rows
from tests.llm.samples import documents, odd_texts


def plainly(texts: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """In the order of ids, null last, then of `texts`."""
    seen, found = set(), []
    for i, text in sorted(texts, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(length)}
        seen.update(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        found.append((str(i), len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize(("length", "crowded", "large"), [(3, 5000, 10**6), (10, 2, 3), (50, 5000, 10**6), (50, 0, 2)])
def test_windows_of_earlier_documents_go(spark, monkeypatch, length, crowded, large):
    monkeypatch.setattr(rows, "LARGE_GROUP", large)
    rng = random.Random(length)
    words = lambda n: [rng.choice(["Uno", "dos", "tres,", "ñu", "five"]) for _ in range(n)]
    passage = words(3 * length)
    texts = [(i, t) for i, t in odd_texts() if len(t or "") < 2000 and i not in (80, None)]
    texts += [(None, " ".join(passage))]
    for i in range(60):  # parts of one passage, begun and ended anywhere
        a, b = sorted(rng.sample(range(3 * length + 1), 2))
        texts.append((500 + i, rng.choice([" ", "\n", " \t"]).join(words(rng.randint(0, length)) + passage[a:b] + words(9))))
    texts += [(600, "a " * 5 * length), (601, "b a " * length), (602, "a " * length), (90, " ".join(passage * 2))]
    got = repeated_windows.remove_repeated_windows(documents(spark, texts), length=length, crowded=crowded).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == plainly(texts, length)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)


def test_long_texts_repeated_rows_and_no_texts(spark):
    docs = documents(spark, odd_texts())
    got = {}
    for r in repeated_windows.remove_repeated_windows(docs).collect():
        got.setdefault(r.doc_id, []).append(r.n_removed / max(1, r.n_words))
    assert len(got[80]) == 3 and got[90] == [0] and got[91] == [1] and got[92][0] > 0.99
    assert repeated_windows.remove_repeated_windows(docs.where("doc_id < 0")).count() == 0
