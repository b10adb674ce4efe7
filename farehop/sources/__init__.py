"""Readers and writers: stored tables, landed API responses and the leg log."""

from farehop.sources.tables import read_table

__all__ = ["read_table"]
