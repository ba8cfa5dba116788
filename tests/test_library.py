"""The catalogue's linked tables against a plain reading of its lines."""

from __future__ import annotations

import pytest

from civicstar.plans.library import catalogue_warehouse_load


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_link_once(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{source}/books.parquet").orderBy("source_file", "source_line").collect()
    clean = lambda text: " ".join(text.lower().split())
    books = {}
    for line in lines:
        books.setdefault(line["_id"], line)
    want = []
    for number, book in enumerate(books.values(), 1):
        title = clean("nan" if book["title"] is None else book["title"])
        for kind, column in (("author", "authors"), ("category", "categories")):
            names = dict.fromkeys(filter(None, (clean(n or "") for n in book[column] or ())))
            want += [(number, title, kind, place, name) for place, name in enumerate(names, 1)]
    got = catalogue_warehouse_load(spark, source).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    members = {(r["kind"], r["name"], r["member_id"]) for r in got}
    assert len(members) == len({m[:2] for m in members}) == len({(m[0], m[2]) for m in members})
