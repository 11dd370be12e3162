"""Output sinks for Parquet tables, CSV forms and workbooks, each published atomically."""
