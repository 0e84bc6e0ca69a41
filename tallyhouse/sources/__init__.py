"""Data sources and sinks: explicit schemas, CSV, Parquet and shared storage."""
