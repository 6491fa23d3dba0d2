"""Readers for the input tables: parquet or CSV, always with declared types."""

from huddle.sources.files import (
    Tables,
    csv_header,
    load_tables,
    read_csv_table,
    read_table,
    read_tracking_files,
    union_by_name,
)

__all__ = [
    "Tables",
    "csv_header",
    "load_tables",
    "read_csv_table",
    "read_table",
    "read_tracking_files",
    "union_by_name",
]
