"""Declared table schemas, readers and writers."""

from carelake.sources.tables import SCHEMAS, LakeTables, read_table

__all__ = ["SCHEMAS", "LakeTables", "read_table"]
