"""Reading typed tables, ingesting raw tables into a lake, sinks and SQL catalog tables."""

from carestrata.sources.claims import TABLE_SCHEMAS, load_tables, read_table

__all__ = ["TABLE_SCHEMAS", "load_tables", "read_table"]
