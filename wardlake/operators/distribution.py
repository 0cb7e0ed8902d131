"""Exact per-group statistics for a numeric column, without collecting a group in one task.

Spark's ``percentile`` holds all distinct values of a group in one aggregation buffer. This module
counts equal values first, then range-partitions the distinct values evenly. A value's rank is its
rank within its partition plus the total weight of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from wardlake.storage.scratch import materialize


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values as ``value``, with their counts as ``weight``."""
    return df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("weight")
    )


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row of summary statistics per group. Group keys must be non-null.

    ``row_count`` counts all rows. The non-null values give ``value_count``, ``mean``, the sample
    ``std_dev`` (0 for a single value) and one column per entry of ``quantiles``: the value at
    position p * (n - 1) among the sorted values, interpolated linearly.
    """
    # Range boundaries come from a random sample, so materialize before reading the result twice.
    partitioned_df = materialize(
        value_counts(df, group_cols, value_col)
        .repartitionByRange(*group_cols, "value")
        .selectExpr(
            *group_cols,
            "spark_partition_id() AS range_no",
            "value",
            "weight AS row_count",
            "IF(value IS NULL, 0, weight) AS weight",
        )
    )
    range_window = Window.partitionBy(*group_cols, "range_no").orderBy("value")
    ranked_df = partitioned_df.join(
        _range_offsets(partitioned_df, group_cols), [*group_cols, "range_no"]
    ).withColumn(
        "values_up_to", col("values_before_range") + F.sum("weight").over(range_window)
    )
    variance_sql = "sum(weight * pow(value - mean, 2)) / greatest(sum(weight) - 1, 1)"
    return ranked_df.groupBy(*group_cols).agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(weight) AS value_count"),
        expr("max(mean) AS mean"),
        expr(f"sqrt({variance_sql}) AS std_dev"),
        *(_quantile(p).alias(name) for name, p in quantiles.items()),
    )


def _range_offsets(partitioned_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the rank offset, group size and group mean, in one row per group and partition."""
    totals_df = partitioned_df.groupBy(*group_cols, "range_no").agg(
        expr("sum(weight) AS size"), expr("sum(weight * value) AS total")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_size = F.sum("size").over(group_window.orderBy("range_no"))
    return totals_df.select(
        *group_cols,
        "range_no",
        (cumulative_size - col("size")).alias("values_before_range"),
        F.sum("size").over(group_window).alias("group_size"),
        try_divide(
            F.sum("total").over(group_window), F.sum("size").over(group_window)
        ).alias("mean"),
    )


def _quantile(p: float) -> Column:
    lower_sql, upper_sql = (
        f"min(value) FILTER (WHERE values_up_to > {round_fn}({p}D * (group_size - 1)))"
        for round_fn in ("floor", "ceil")
    )
    fraction_sql = f"({p}D * (sum(weight) - 1)) % 1"
    return expr(f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({fraction_sql})")
