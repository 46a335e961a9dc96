"""Readers and writers: Parquet tables, gzip TSV catalog files, CSV results."""
