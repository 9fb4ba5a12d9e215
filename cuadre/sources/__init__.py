"""Readers and writers: Parquet tables and spreadsheet workbooks."""
