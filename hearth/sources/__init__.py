"""Declared schemas, scans of landed files and writers."""

from hearth.sources.tables import SourceTables, read_table, table_path

__all__ = ["SourceTables", "read_table", "table_path"]
