"""Command line: run the whole batch load from extracts to a warehouse folder.

    spark-submit --py-files civicstar.zip civicstar/__main__.py \\
        --source /data/extracts --warehouse /data/warehouse

or ``python -m civicstar ...`` with PySpark installed.  The run log (pruned
columns and cells per file, duplicates removed, lines read, rows loaded) is
printed as tab-separated lines.  With ``--delivered`` the source folder holds the
files as delivered (semicolon-separated text and JSON Lines), which are stored
as extracts first.  Re-running into the same warehouse appends
only new dimension members and replaces the batch's fact rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from civicstar.plans.deliveries import store_extracts
from civicstar.plans.full_run import run_batch
from civicstar.session import work_path
from civicstar.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicstar", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder holding the extracts")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder (shared storage)")
    parser.add_argument("--delivered", action="store_true", help="the source folder holds the delivered text files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("civicstar").getOrCreate()
    source = args.source
    if args.delivered:
        source = work_path(spark, "extracts")
        store_extracts(spark, args.source, source)
    log = run_batch(spark, source, Warehouse(spark, args.warehouse))
    for row in log.orderBy("item", "subject").collect():
        print(f"{row['item']}\t{row['subject']}\t{row['value']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
