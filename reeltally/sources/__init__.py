"""Data I/O: explicit schemas, CSV and Parquet readers, sinks and incremental tables."""
