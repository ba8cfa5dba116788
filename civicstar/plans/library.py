"""The book catalogue as linked tables: books, authors, categories and the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.text import clean_text
from civicstar.operators.dedup import keep_first
from civicstar.operators.numbering import dense_ids, sequential_ids
from civicstar.plans.common import raw_lines
from civicstar.session import frozen_until_done, work_path

# Kind of member -> the list column that names them.
MEMBERS = {"author": "authors", "category": "categories"}


def load_library(books: DataFrame, root: str) -> None:
    """Write the tables ``book``, ``author``, ``category``, ``book_author`` and
    ``book_category`` under ``root``.

    The first line of an id stands for the book.  Names that differ only in case
    or spacing are one member; empty ones are none.  ``position`` is a name's
    place among those of its book.
    """
    spark, order = books.sparkSession, ["source_file", "source_line"]
    with frozen_until_done(spark):
        first = keep_first(books, ["_id"], order)
        sequential_ids(first.drop("book_id"), order, "book_id").write.parquet(f"{root}/book")
        stored = spark.read.parquet(f"{root}/book")
        for kind, column in MEMBERS.items():
            cleaned = F.filter(F.transform(column, lambda name: clean_text(name, None)), lambda name: name != "")
            # Of equal names, array_distinct keeps the first.
            names = stored.select("book_id", F.posexplode(F.array_distinct(cleaned)).alias("place", "name"))
            dense_ids(names.select("name").distinct(), "member_id").write.parquet(f"{root}/{kind}")
            links = names.join(spark.read.parquet(f"{root}/{kind}"), "name")
            links.select("book_id", (F.col("place") + 1).alias("position"), "member_id").write.parquet(f"{root}/book_{kind}")


def catalogue_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the catalogue; return every link from a book to an author or category."""
    root = work_path(spark, "library")
    load_library(raw_lines(spark, source_dir, "books", tokens=False), root)
    books = spark.read.parquet(f"{root}/book").select("book_id", clean_text(F.col("title")).alias("title"))
    authors, categories = (
        books.join(spark.read.parquet(f"{root}/book_{kind}"), "book_id")
        .join(spark.read.parquet(f"{root}/{kind}"), "member_id")
        .select("book_id", "title", F.lit(kind).alias("kind"), "position", "name", "member_id")
        for kind in MEMBERS
    )
    return authors.union(categories)
