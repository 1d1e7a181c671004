"""Scans and sinks: text lines, key/value lines and line tables."""

from tallyline.sources.tables import LINE_TABLES, read_table
from tallyline.sources.text import (
    read_key_value,
    read_lines,
    read_lines_in_order,
    split_key_value,
    write_key_value,
    write_lines,
)

__all__ = [
    "LINE_TABLES",
    "read_key_value",
    "read_lines",
    "read_lines_in_order",
    "read_table",
    "split_key_value",
    "write_key_value",
    "write_lines",
]
