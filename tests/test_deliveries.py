"""Files as delivered: headers in any order, both encodings, JSON Lines."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from civicstar.functions.nulls import SOURCE_COLUMNS
from civicstar.plans.deliveries import store_extracts, typed_as_found
from civicstar.sources import schemas
from civicstar.sources.readers import read_delimited, read_extract
from tests.fixtures import small_run


def test_values_follow_their_header(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("id_local;rotulo;barrio\n1;BAR;SOL\n", "utf-8")
    (tmp_path / "b.csv").write_text("barrio;extra;id_local;rotulo\nGOYA;x;2;CAFE\nSOL;y;3;NA\n", "utf-8")
    (tmp_path / "c.csv").write_text("id_local\n4\n", "utf-8")
    (tmp_path / "empty.csv").write_text("", "utf-8")
    schema = schemas._flat("id_local BIGINT, rotulo STRING, barrio STRING, source_file STRING, source_line BIGINT")
    lines = read_delimited(spark, str(tmp_path), schema)
    assert sorted(map(tuple, lines.collect())) == [
        (1, "BAR", "SOL", "a b.csv", 1), (2, "CAFE", "GOYA", "b.csv", 1),
        (3, "NA", "SOL", "b.csv", 2), (4, None, None, "c.csv", 1),
    ]
    assert dict(typed_as_found(lines).dtypes)["id_local"] == "bigint"
    (tmp_path / "d.csv").write_text("other\n1\n", "utf-8")
    with pytest.raises(ValueError, match="none of the columns"):
        read_delimited(spark, str(tmp_path), schema)


def test_extracts_equal_what_was_delivered(spark, scratch):
    source = small_run(spark, f"{scratch}/src")
    delivered = Path(scratch, "delivered")
    delivered.mkdir()
    for table, encoding in (("terrazas", "latin-1"), ("locales", "latin-1"), ("licencias", "utf-8")):
        files: dict[str, list[list[str]]] = {}
        for row in read_extract(spark, source, table).orderBy("source_line").collect():
            values = {k: "" if v is None else str(v) for k, v in row.asDict().items() if k not in SOURCE_COLUMNS}
            names = sorted(values, reverse="2022" in row["source_file"])
            lines = files.setdefault(row["source_file"], [names])
            lines.append([values[n] for n in names])
        for name, lines in files.items():
            (delivered / name).write_bytes("".join(";".join(x) + "\n" for x in lines).encode(encoding))
    books = read_extract(spark, source, "books").orderBy("source_line").collect()
    records = [{k: v for k, v in b.asDict(recursive=True).items() if k not in SOURCE_COLUMNS} for b in books]
    (delivered / "books.json").write_text("".join(json.dumps(r) + "\n" for r in records), "utf-8")

    store_extracts(spark, str(delivered), f"{scratch}/extracts")
    for table in ("terrazas", "locales", "licencias", "books"):
        got, want = (sorted(map(repr, read_extract(spark, d, table).collect())) for d in (f"{scratch}/extracts", source))
        assert got == want, table
