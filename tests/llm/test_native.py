"""Sharding, exact duplicates and mixing, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicstar.llm import exact_dedup, mixing, sharding
from civicstar.llm.rows import ascii_lower, running_total, with_row_id, word_count
from civicstar.session import freeze, work_path
from tests.llm.samples import documents, ids, odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_text_helpers(spark):
    texts = ["", "ABC xyz", "ÀÉ İ AB", "a b c\x0bd", None, " lead", "\x1c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select(ascii_lower(F.col("text")), word_count(F.col("text"))).collect()
    assert [r[0] for r in got] == [t.translate(LOWER) if t is not None else None for t in texts]
    assert [r[1] for r in got] == [count_words(t) for t in texts]


def test_running_total_over_many_buckets(spark):
    rows = with_row_id(spark.range(500)).withColumn("g", F.when(F.col("id") % 3 == 0, 1).otherwise(2))
    rows = freeze(rows.withColumn("h", F.xxhash64(F.col("id") % 100)))
    got = running_total(rows, "g", "h", "id", "before", rows_per_bucket=20).collect()
    assert len(got) == 500
    for g in (1, 2):
        own = sorted((r.before, r.id) for r in got if r.g == g)
        total = 0
        for before, value in own:
            assert before == total
            total += value


def fewest_bytes(sizes: list[int], shards: int) -> int:
    """The smallest largest part of any cutting, by trying every capacity in turn."""

    def fits(capacity: int) -> bool:
        parts, room = 1, capacity
        for size in sizes:
            if size > capacity:
                return False
            if size > room:
                parts, room = parts + 1, capacity
            room -= size
        return parts <= shards

    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_the_best_cutting(spark, shards):
    rows = [(i, t) for i, t in odd_texts() if len(t or "") < 5000]
    docs = documents(spark, rows)
    got = sharding.assign_shards(docs, shards).collect()
    assert ids(r.doc_id for r in got) == ids(r[0] for r in rows)
    by_text, by_shard = defaultdict(set), defaultdict(list)
    for r in got:
        by_text[r.text_crc32].add(r.shard)
        by_shard[r.shard].append(r)
    assert Counter((r.size, r.text_crc32) for r in got) == Counter(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows
    )
    # Null and empty texts have one checksum but are two groups.
    assert all(len(s) == 1 for c, s in by_text.items() if c)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    groups = docs.groupBy(F.xxhash64("text").alias("h")).agg(F.sum(sharding.text_size(F.col("text")))).collect()
    sizes = [size for _, size in sorted(map(tuple, groups))]
    assert max(sum(r.size for r in own) for own in by_shard.values()) == fewest_bytes(sizes, shards)


def test_cuts_are_refined_where_hashes_crowd(spark):
    close = [(2**40 + k, 10 + k % 7) for k in range(300)] + [(-(2**60), 3), (2**62, 900)]
    rows = freeze(spark.createDataFrame(close, "text_hash long, size long"))
    cuts = sharding.find_cuts(rows, 5)
    sizes = [size for _, size in sorted(close)]
    parts = Counter()
    for h, size in close:
        parts[sum(h > c for c in cuts)] += size
    assert max(parts.values()) == fewest_bytes(sizes, 5) and max(parts) < 5


def test_cuts_beside_one_text_with_very_many_copies(spark):
    step = 2**64 // 4000
    spread = [(-(2**63) + k * step + k, 10 + k % 7) for k in range(4000)] + [(1234567, 9000)]
    rows = freeze(spark.createDataFrame(spread, "text_hash long, size long"))
    cuts = sharding.find_cuts(rows, 8)
    parts = Counter()
    for h, size in spread:
        parts[sum(h > c for c in cuts)] += size
    assert max(parts.values()) == fewest_bytes([size for _, size in sorted(spread)], 8) and max(parts) < 8


def test_written_shards_hold_every_document(spark):
    rows = odd_texts()
    path = work_path(spark, "shards")
    sharding.write_shards(documents(spark, rows).drop("shard"), path, 4)
    back = spark.read.parquet(path)
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(rows)


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 7}, {"block_bytes": 16, "digest": lambda b: F.length(b).cast("long")}]
)
def test_names_are_equal_exactly_for_equal_texts(spark, options):
    texts = ["", "a", "abcdefg" * 9, "abcdefg" * 9, "abcdefg" * 8, "abcdefg" * 8 + "abcdefh", "é" * 40, "é" * 40, "", "b"]
    rows = freeze(with_row_id(spark.createDataFrame([(t,) for t in texts], "normal string").coalesce(1)))
    names = {r["__row"]: (r.level, r.name) for r in exact_dedup.name_documents(rows, **options).collect()}
    text = {r["__row"]: r.normal for r in rows.collect()}
    assert len(names) == len(texts)
    for a in text:
        for b in text:
            assert (names[a] == names[b]) == (text[a] == text[b])


def test_exact_duplicates(spark):
    rows = odd_texts()
    docs = documents(spark, rows)
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    want = Counter()
    for text, own in groups.items():
        keep = max((i for i in own if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, keep, len(own), sha) for i in own)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((t or "").translate(LOWER) for t in (r.text for r in kept.collect())) == Counter(groups.keys())


def reshared(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by giving out the excess again and again."""
    total, full = sum(sizes.values()), {}
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        rest = total - sum(full.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s: most * sizes[s] for s in left if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mixture_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 13))) for i in range(600)] + [(None, None), (3, "a b"), (3, "a b")]
    docs = spark.createDataFrame(
        [(i, t, "big" if k % 10 else [None, "a", "ä", "z"][k // 10 % 4]) for k, (i, t) in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    docs = freeze(docs)
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += count_words(r.text)
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = reshared(dict(sizes), {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    plan = mixing.plan_mixture(docs)
    got = plan.collect()
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source_size] += r.copies * r["size"]
    assert len(set(sizes.values())) == len(sizes)
    for source, size in sizes.items():
        target = next(r.target for r in got if r.source_size == size)
        assert target == pytest.approx(want[source])
        assert abs(taken[size] - target) <= 6.5
    assert sorted(map(str, got)) == sorted(map(str, mixing.plan_mixture(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_empty_tables(spark):
    docs = documents(spark, odd_texts()).where("doc_id < 0")
    docs = freeze(docs)
    assert sharding.assign_shards(docs, 8).count() == 0
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert mixing.plan_mixture(docs).count() == 0
    assert mixing.mix_documents(docs).count() == 0
