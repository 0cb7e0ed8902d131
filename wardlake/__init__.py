"""A clinical data lake on Spark: ingest, clean, integrate and analyse multi-site patient data."""

__version__ = "0.1.0"
