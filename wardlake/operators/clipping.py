"""Exact iterative outlier removal (sigma clipping) per group, in far fewer passes than rounds.

Each pass aggregates a group's remaining values into narrow histogram bins, each with its count,
mean, variance, min and max. Clipping rounds run on the histogram as long as the bounds fall between
bins. Only a bound that splits a bin requires another pass over the values. Measurements with about
three significant digits get one bin per distinct value and converge in the first pass.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlake.operators.joins import join_skewed, union_all
from wardlake.storage.scratch import materialize

# Doubles span 2,098 powers of two per sign, which caps the bin count regardless of group size.
# A lab test whose values span six orders of magnitude has at most 41,000 bins.
BINS_PER_OCTAVE = 2048

_STATE_SCHEMA = (
    "row_count bigint, kept_count bigint, rounds int, mean double, std_dev double,"
    " low double, high double, finished boolean"
)
_CARRYOVER_COLUMNS = ("row_count", "rounds", "low", "high")


def clip_outliers(
    df: DataFrame, group_col: str, value_col: str, sigma: float = 3.0
) -> DataFrame:
    """Drop values over ``sigma`` sample standard deviations from the mean, until convergence.

    Returns one row per string key in ``group_col``, with ``row_count``, ``kept_count``, the number
    of ``rounds`` that removed values, and the ``mean`` and ``std_dev`` of the remaining values.
    Keys and values must be non-null.
    """
    values_df = materialize(df.select(group_col, col(value_col).alias("value")))
    remaining_df = values_df.selectExpr(
        "*",
        "0L AS row_count",
        "0 AS rounds",
        "double('-inf') AS low",
        "double('inf') AS high",
    )
    results = []
    while True:
        state_df = materialize(
            _build_histogram(remaining_df, group_col)
            .groupBy(group_col)
            .applyInPandas(
                _make_histogram_clipper(group_col, sigma),
                f"{group_col} string, {_STATE_SCHEMA}",
            )
        )
        results.append(state_df.where("finished").drop("low", "high", "finished"))
        unconverged_df = state_df.where("NOT finished").select(
            group_col, *_CARRYOVER_COLUMNS
        )
        if unconverged_df.isEmpty():
            return union_all(results)
        remaining_df = join_skewed(values_df, unconverged_df, group_col).where(
            "value BETWEEN low AND high"
        )


def _build_histogram(values_df: DataFrame, group_col: str) -> DataFrame:
    bin_keys = (expr("value < 0"), expr(f"floor(log2(abs(value)) * {BINS_PER_OCTAVE})"))
    return (
        values_df.groupBy(group_col, *bin_keys)
        .agg(
            expr("count(*) AS weight"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
            expr("avg(value) AS center"),
            expr("var_pop(value) AS variance"),
            *(F.max(name).alias(name) for name in _CARRYOVER_COLUMNS),
        )
        .select(
            group_col,
            "weight",
            "least",
            "greatest",
            "center",
            "variance",
            *_CARRYOVER_COLUMNS,
        )
    )


def _make_histogram_clipper(
    group_col: str, sigma: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    # Closures are serialized by value, so executors don't need this package installed.
    def clip_histogram(bins: pd.DataFrame) -> pd.DataFrame:
        initial_state = bins.iloc[0]
        row_count = max(initial_state.row_count, bins.weight.sum())
        rounds = initial_state.rounds
        low = initial_state.low
        high = initial_state.high
        bins = bins.sort_values("least").assign(
            center=lambda pdf: pdf.center.clip(pdf.least, pdf.greatest),
            variance=lambda pdf: pdf.variance.where(pdf.least < pdf.greatest, 0.0),
        )
        while True:
            count = bins.weight.sum()
            mean = (bins.center * (bins.weight / count)).sum()
            # hypot avoids overflow when summing the squares of extremely large values.
            rms_deviations = np.hypot(
                np.sqrt(bins.variance), bins.center - mean
            ).to_numpy()
            weights = bins.weight.to_numpy() / max(count - 1, 1)
            std_dev = np.hypot.reduce(rms_deviations * np.sqrt(weights))
            # The tolerance keeps rounding error from excluding a value exactly on a bound.
            threshold = sigma * std_dev * (1 + 1e-13) + 4 * np.spacing(abs(mean))
            low = max(low, mean - threshold)
            high = min(high, mean + threshold)
            in_bounds = (bins.least >= low) & (bins.greatest <= high)
            out_of_bounds = (bins.greatest < low) | (bins.least > high)
            converged = in_bounds.all()
            rounds += not converged
            if converged or not (in_bounds | out_of_bounds).all():
                state = (
                    initial_state[group_col],
                    row_count,
                    count,
                    rounds,
                    mean,
                    std_dev,
                    low,
                    high,
                )
                return pd.DataFrame([(*state, converged)])
            bins = bins[in_bounds]

    return clip_histogram
