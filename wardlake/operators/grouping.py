"""Helpers for grouping by ID in sort-based aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def hash_prefixed_keys(*keys: str) -> list[str]:
    """Return SQL expressions that group the same way as ``keys`` but are cheaper to sort by.

    Spark sorts on an eight-byte prefix of the first column and compares whole rows on a tie.
    IDs tend to share that prefix; their hashes don't.
    """
    return [f"xxhash64({', '.join(keys)})", *keys]


def aggregate_per_id(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Run ``df.groupBy(key).agg(...)``, optimized for set, string or struct aggregates."""
    key_hash, _ = hash_prefixed_keys(key)
    return df.groupBy(expr(f"{key_hash} AS _hash"), key).agg(*aggregates).drop("_hash")
