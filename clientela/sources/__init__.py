"""Readers for the raw feed formats, and the Parquet tables that jobs read and write."""
