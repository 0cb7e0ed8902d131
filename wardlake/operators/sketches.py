"""Bounded-size summaries of arbitrarily large inputs: frequent keys and stratified samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from wardlake.storage.scratch import materialize

# Merge sketches in two levels so that no single task merges the sketches of every scan task.
_MERGE_GROUPS = 64


def frequent_keys(df: DataFrame, keys: Sequence[str], min_fraction: float) -> DataFrame:
    """Return the keys that occur in at least ``min_fraction`` of rows, with an ``approx_count``.

    No key below half that fraction is returned. Only frequent-items sketches are shuffled, never
    the keys. A sketch that tracks m items has an error under 3.5 / m of the row count; m is chosen
    to keep that below a quarter of ``min_fraction``, and the threshold lies midway between the two
    guarantees.
    """
    max_items_tracked = math.ceil(16 / min_fraction)
    max_results = math.ceil(2 / min_fraction)
    items_df = df.select(
        to_json(struct(*keys)).alias("item"), spark_partition_id().alias("task")
    )
    sketches_df = items_df.groupBy(col("task") % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Grouping by a constant returns no row for empty input, which has no sketch to read.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))", "total"
        )
        .filter(f"count >= {0.75 * min_fraction}D * total")
        .withColumn("key", from_json("item", df.select(*keys).schema))
        .selectExpr("key.*", "count AS approx_count")
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null stratum, each with its ``sample_weight``.

    Rows are selected by a hash of the unique ``key``, so the sample is unaffected by row order,
    partitioning or task retries. Each scan task ranks its own rows first, so at any
    ``sample_size`` only each task's top rows enter the final ranking for a stratum.
    """

    def sample_per_group(candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        hash_window = Window.partitionBy(*group_cols).orderBy(
            xxhash64(lit(seed), key), key
        )
        return candidates_df.withColumn("_draw", row_number().over(hash_window)).filter(
            f"_draw <= {sample_size}"
        )

    df = materialize(df)
    sampled_df = sample_per_group(
        sample_per_group(
            df.withColumn("_task", spark_partition_id()), stratum_col, "_task"
        ),
        stratum_col,
    )
    weights_df = df.groupBy(stratum_col).agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS sample_weight")
    )
    return sampled_df.join(weights_df, stratum_col).select(*df.columns, "sample_weight")
