"""Reading the raw shop tables and writing or reading CSV folders."""

from shoplens.sources.tables import RAW_TABLES, Tables, read_table

__all__ = ["RAW_TABLES", "Tables", "read_table"]
