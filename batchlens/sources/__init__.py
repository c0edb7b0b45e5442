"""Readers and writers: Parquet tables, text lines, delimited output, staged copies."""
