"""Readers and writers for stored tables and landed files."""

from geotrail.sources.tables import preview_table, read_table, scan_table, table_path, write_table

__all__ = ["preview_table", "read_table", "scan_table", "table_path", "write_table"]
