"""Readers for the job inputs and writers for their outputs."""

from quarry.sources.tables import (read_csv, read_json_records, read_lines, read_pages, read_parquet_parts,
                                   read_table, table_schema)

__all__ = ["read_table", "read_lines", "read_parquet_parts", "read_csv", "read_json_records", "read_pages",
           "table_schema"
           ]
