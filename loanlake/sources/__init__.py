"""Readers for delimited text, Parquet, whole files and downloads."""
