"""Table readers, schema checks and the workbook parser."""

from rosterscope.sources.tables import SCHEMAS, Tables, read_table, require_columns

__all__ = ["SCHEMAS", "Tables", "read_table", "require_columns"]
