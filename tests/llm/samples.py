"""Small document tables with awkward rows, all made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from civicstar.session import freeze

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, kept string"


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: nulls, empties, ties, repeated rows, copies, a very long text."""
    rng = random.Random(7)
    words = ["Alfa", "beta", "gamma,", "Ñandú", "delta.", "été", "x", "omega"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    copy, long = text(40), text(30_000)
    rows = [(i, text(rng.randint(1, 60))) for i in range(40)]
    rows += [(i, copy) for i in range(40, 60)] + [(60, copy.upper()), (61, copy.lower()), (62, copy + " tail")]
    rows += [(70, None), (71, ""), (72, " \t\n"), (73, " "), (None, "no id"), (None, None), (None, copy)]
    rows += [(80, "same row"), (80, "same row"), (80, "other text, same id")]
    rows += [(90, long), (91, long), (92, long[:-1] + "!")]
    return rows


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A stored table of documents with two columns whose names operators also use."""
    full = [(i, t, "en", [None, "b", "a", "ç"][k % 7 % 4], len(t or ""), 5, "yes") for k, (i, t) in enumerate(rows)]
    return freeze(spark.createDataFrame(full, SCHEMA).repartition(3))


def ids(values) -> list:
    """Sorted with nulls last."""
    return sorted(values, key=lambda v: (v is None, v))
