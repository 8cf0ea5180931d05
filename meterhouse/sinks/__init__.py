"""Output sinks: Parquet tables, catalog datasets and plain files."""
