"""Readers and writers: Parquet tables, raw JSON records, processed CSV, report JSON."""
