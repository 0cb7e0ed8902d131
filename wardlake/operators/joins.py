"""Join and union helpers that centralize broadcast, skew and null-key handling."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum on-disk size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_OTHER_KEY = "_other_key"
_NUM_SALTS = 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's input files; very large if any input's size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's files are small; otherwise leave it to a shuffle join."""
    return (
        broadcast(lookup_df)
        if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def join_skewed(
    facts_df: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a ``key`` that may be heavily skewed in ``facts_df``.

    Adaptive query execution (AQE) splits a skewed partition only if both shuffles are exclusive to
    the join. It skips this when a side is already partitioned by the key, as after deduplication,
    or when a downstream aggregation would reuse the join's partitioning. Adding the key's hash to
    the join condition prevents both cases without changing the result.
    """
    join_condition = expr(
        f"xxhash64({key}) = xxhash64({_OTHER_KEY}) AND {key} = {_OTHER_KEY}"
    )
    return facts_df.join(
        other.withColumnRenamed(key, _OTHER_KEY), join_condition, how
    ).drop(_OTHER_KEY)


def lookup_salted(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on a salted key to spread each key's rows over many tasks without relying on AQE.

    A lookup row is replicated only for the salts its key uses, so rare keys need no extra copies.
    """
    salted_facts_df = facts_df.withColumn(
        "_salt", expr(f"pmod(xxhash64({spread_by}), {_NUM_SALTS})")
    )
    salted_lookup_df = (
        salted_facts_df.select(key, "_salt").distinct().join(lookup_df, key)
    )
    return salted_facts_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def join_null_safe(df: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    """Join on a record ID using null-safe equality. The key must have the same type on both sides.

    IDs tend to share the prefix that Spark sorts on, so their hashes are compared first.
    """
    join_condition = expr(
        f"xxhash64({key}) = xxhash64({_OTHER_KEY}) AND {key} <=> {_OTHER_KEY}"
    )
    return df.join(other.withColumnRenamed(key, _OTHER_KEY), join_condition, how).drop(
        _OTHER_KEY
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
