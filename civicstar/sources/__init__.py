"""Declared schemas, extract readers, delimited export and the Parquet warehouse."""

from civicstar.sources.delimited import export_and_read_back, read_delimited_export, write_delimited
from civicstar.sources.readers import (
    FAMILY_PREFIXES,
    from_file,
    read_delimited,
    read_extract,
    read_json_lines,
    starts_with,
    typed_read,
)
from civicstar.sources.warehouse import Warehouse

__all__ = [
    "FAMILY_PREFIXES",
    "Warehouse",
    "export_and_read_back",
    "from_file",
    "read_delimited",
    "read_delimited_export",
    "read_extract",
    "read_json_lines",
    "starts_with",
    "typed_read",
    "write_delimited",
]
