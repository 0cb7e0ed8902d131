"""Cleaning, deduplication and data quality auditing of raw records."""
