"""Readers and writers for Parquet tables, raw input files, job outputs and updatable tables."""
