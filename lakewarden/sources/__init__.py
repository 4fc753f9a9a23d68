"""Readers for the input tables, with declared schemas."""

from lakewarden.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
