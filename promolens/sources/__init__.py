"""Readers: the export-row Parquet table, raw export lines, report requests."""
