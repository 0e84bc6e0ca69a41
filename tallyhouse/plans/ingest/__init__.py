"""Data ingestion: CSV import and export, HTML record extraction and missing value audits."""
