"""Output sinks: Parquet tables with atomic commits, and JSON files with explicit names."""
