"""Readers and writers."""

from reelstats.sources.editions import publish, published
from reelstats.sources.files import (
    archive_raw,
    read_export_csv,
    read_folder,
    read_landed_json,
    write_table,
)
from reelstats.sources.tables import read_table, table_path

__all__ = [
    "archive_raw",
    "publish",
    "published",
    "read_export_csv",
    "read_folder",
    "read_landed_json",
    "read_table",
    "table_path",
    "write_table",
]
