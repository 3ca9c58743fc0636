"""Readers and writers: Parquet tables, JSON-lines exports, CSV folders."""

from reviewlab.sources.tables import load_table, load_tables

__all__ = ["load_table", "load_tables"]
