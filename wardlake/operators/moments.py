"""Statistical moments of column pairs, for correlation and linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.operators.joins import union_all


def paired_moments(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute one row of statistics per (x, y) column pair, over rows where both are non-null.

    Returns ``x_name``, ``y_name``, ``pair_count``, ``x_mean``, ``y_mean``, the least-squares
    ``slope`` of y on x, and Pearson's ``correlation``. The last two are null when undefined.
    Constant columns are detected by min and max, since variance is subject to rounding error.
    """
    stack_args = ", ".join(
        f"'{x}', '{y}', IF({y} IS NULL, NULL, {x}), IF({x} IS NULL, NULL, {y})"
        for x, y in column_pairs
    )
    # An all-null row doesn't affect the aggregates, but makes every pair appear for empty input.
    padded_df = union_all([df, df.sparkSession.range(1, numPartitions=1).select()])
    return (
        padded_df.selectExpr(
            f"stack({len(column_pairs)}, {stack_args}) AS (x_name, y_name, x, y)"
        )
        .groupBy("x_name", "y_name")
        .agg(
            expr("count(x) AS pair_count"),
            expr("avg(x) AS x_mean"),
            expr("avg(y) AS y_mean"),
            expr("IF(min(x) < max(x), stddev_pop(x), NULL) AS x_spread"),
            expr("IF(min(y) < max(y), stddev_pop(y), NULL) AS y_spread"),
            expr("IF(min(y) < max(y), covar_pop(x, y), 0) AS covariance"),
        )
        .withColumn(
            "r", expr("nanvl(try_divide(covariance, x_spread * y_spread), NULL)")
        )
        .selectExpr(
            "x_name",
            "y_name",
            "pair_count",
            "x_mean",
            "y_mean",
            "try_divide(covariance, x_spread * x_spread) AS slope",
            "IF(abs(r) > 1 OR x_name = y_name, signum(r), r) AS correlation",
        )
    )
