"""The audit of filter orders against a run of every order over every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from civicstar.llm.filter_audit import audit_filters
from civicstar.session import freeze

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text: str, seen: bool) -> set[str]:
    words = WORD.findall(text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": seen,
    }
    return {name for name, fails in checks.items() if fails}


@pytest.fixture
def texts() -> list[tuple]:
    """Texts made up for the test, of all kinds that a filter looks at."""
    rng = random.Random(3)
    rows = [(i, None, None) for i in (1, 2)] + [(3, "", "a"), (4, "ÑÑ é", None), (None, "", "a"), (None, "no id", "b")]
    for i in range(10, 250):
        words = [f"w{rng.randrange(rng.choice([20, 5000]))}" for _ in range(rng.choice([5, 199, 200, 300]))]
        words += rng.choice([[], ["A" * rng.randint(1, 60)], ["50%"], ["ÁÉ|"]])
        rows.append((i, " ".join(words), rng.choice(["a", "b", "", None])))
    return rows + [(1000 - i, text, source) for i, text, source in rows[40:120]]


def test_every_order(spark, texts):
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i, *_ in texts if i and i % 7] + [(10, 1, None), (10, None, 1)]
    docs = spark.createDataFrame([(*row, 7) for row in texts], "doc_id long, text string, source string, failed int")
    got = audit_filters(freeze(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    good, toxic = ({i for i, *marks in labels if marks[k]} for k in (0, 1))
    seen, fails = set(), []
    for i, text, source in sorted(texts, key=lambda r: (r[0] is None, r[0] or 0, r[2] or "")):
        fails.append((i, source or "", failed(text or "", (text or "") in seen)))
        seen.add(text or "")
    want, removed_by = {}, Counter()
    for part in {source for _, source, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, source, f in fails if source == part]
            total = [f for _, f in left]
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for f in total) - len(gone), total.count({name}),
                    len(good.intersection(gone)), len(toxic.intersection(gone)),
                )
    want = {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in want.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == want
    assert audit_filters(docs.where("doc_id < 0"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0
