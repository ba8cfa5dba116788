"""Near duplicates of texts and embeddings, and chat logs, against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from civicstar.llm import chat, embedding_dedup, simhash
from civicstar.operators.components import connected_components
from civicstar.session import freeze
from tests.llm.samples import documents, ids, odd_texts


def components(nodes, links) -> dict:
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (150, 129)]
    table = freeze(spark.createDataFrame(links, "a long, b long"))
    got = {r.node: r.root for r in connected_components(table).collect()}
    want = components({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if n != r}


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark):
    rows = odd_texts()
    docs = documents(spark, rows)
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{plain_fingerprint(t):016x}") for i, t in rows)
    prints = {plain_fingerprint(t) for _, t in rows}
    root = components(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3])
    members = defaultdict(list)
    for i, t in rows:
        members[root[plain_fingerprint(t)]].append(i)
    for r in got:
        own = members[root[int(r.fingerprint, 16)]]
        assert r.component_id == min((i for i in own if i is not None), default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(members)


def test_links_join_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, np.uint64)
    values = set(map(int, centres))
    for centre in map(int, centres):
        for _ in range(8):  # up to four bits off, so some are one too far
            centre ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            values.add(centre)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    table = freeze(spark.createDataFrame(signed, "fingerprint long"))
    for bits in (1, 2, 3, 5):
        near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
        for group_rows in (16384, 4):
            links = [(r.a % 2**64, r.b % 2**64) for r in simhash.link_fingerprints(table, bits, group_rows).collect()]
            assert components(values, links) == components(values, near)
    assert simhash.link_fingerprints(table, 0).count() == 0


def test_lattice_points_are_the_nearest():
    steps = embedding_dedup.shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    home = embedding_dedup.nearest_point(x)
    around = home[:, None] + steps
    assert (((x - home) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - around) ** 2).sum(axis=2) + 1e-9).all()


@pytest.mark.parametrize("size", [3, 8, 16, 32, 64])
def test_near_vectors_of_any_length_meet(size):
    rng = np.random.default_rng(size)
    x, y = rng.normal(size=(2, 10_000, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + np.sqrt(1 - 0.98**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    met = np.zeros(len(x), bool)
    for table in range(embedding_dedup.TABLES):
        a, b = (embedding_dedup.lattice_cells(v, table, embedding_dedup.PROBES, embedding_dedup.SCALE) for v in (x, y))
        met |= (a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)
    assert (~met).sum() <= 5


def test_near_embeddings(spark):
    rng = np.random.default_rng(5)
    rows, centre = [], rng.normal(size=(12, 32))
    for i in range(300):
        v = centre[i % 12] + rng.normal(size=32) * (0.1 if i % 5 else 0.02)
        rows.append((i, v.tolist(), i % 12 % 3))
    same = rows[0][1]
    rows += [(300 + i, same, 0) for i in range(20)] + [(330, (np.array(same) * 7).tolist(), 0), (331, same, None), (332, same, 1)]
    nan, inf = float("nan"), float("inf")
    rows += [(340, None, 0), (341, [], 0), (342, [0.0] * 32, 0), (343, [None] * 32, 0), (344, [nan] * 32, 0)]
    rows += [(345, [inf] * 32, 0), (346, [1.0, 2.0], 0), (347, [2.0, 4.0], 0)]
    table = freeze(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    bad = {*range(340, 346), 331}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i not in bad}
    label = {i: (l, len(v or [])) for i, v, l in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    root = components([r[0] for r in rows], links)
    degree = Counter(n for link in links for n in link)
    # Few vectors are a crowd in the later runs: most pairs, then all, are compared in blocks.
    for limits in ({}, {"crowd": 3, "block": 4}, {"crowd": 0, "block": 50}):
        got = embedding_dedup.near_embeddings(table, **limits).collect()
        assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == sorted(
            (i, degree[i], root[i], root[i] == i) for i, _, _ in rows
        )
    assert embedding_dedup.near_embeddings(freeze(table.where("vec_id < 0"))).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up turns: each list is one logged conversation.
    talks = {
        1: [("user", "hi")],
        2: [("user", "hi"), ("assistant", "hello")],
        3: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        4: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        5: [("user", "hi"), ("assistant", None)],
        6: [("user", "hi"), ("assistant", "")],
        7: [("us", "erhi")],
    }
    rows = [(c, n, role, text) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows += [(3, 0, "user", "hi"), (None, 0, "user", "stray"), (None, 4, None, None)]
    log = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id or r.chat: r for r in chat.format_conversations(log).collect()}
    assert {k for k in got if isinstance(k, int)} == {3, 5, 6, 7} and len(got) == 6
    assert (got[3].n_turns, got[3].copies) == (3, 2)
    assert got[3].chat == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\nbye\n<|end|>\n"
    assert chat.format_conversations(log.where("turn < 0")).count() == 0


def test_empty_documents(spark):
    docs = freeze(documents(spark, odd_texts()).where("doc_id < 0"))
    assert ids(r.doc_id for r in simhash.near_duplicates(docs).collect()) == []
