"""Batch jobs that write to the lake.

Each job takes ``(spark, source_dir, lake_dir)`` and returns a DataFrame read back from its output.
If ``lake_dir`` is omitted, the job creates a new lake in the cluster's shared storage. Every job is
safe to rerun after an interruption at any point.
"""
