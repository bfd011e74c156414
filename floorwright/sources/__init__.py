"""Input sources: Parquet tables, a directory tree of JSON files, and the ad service."""
