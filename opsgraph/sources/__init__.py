"""Readers and writers: CSV exports in, CSV reports and Parquet graph tables out."""
