"""Readers and writers: source tables, delimited text, snapshots, layers, JDBC."""

from sightline.sources.tables import SCHEMAS, SourceTables, load_tables

__all__ = ["SCHEMAS", "SourceTables", "load_tables"]
