"""Readers for site data: CSV, JSON and Parquet datasets, and tables of raw file contents."""
