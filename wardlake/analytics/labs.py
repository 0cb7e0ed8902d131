"""Lab result analytics: reference range checks, statistics, trends and correlations with age."""

import datetime as dt
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, percentile_approx, upper, when

from wardlake.analytics.demographics import ages
from wardlake.operators.clipping import clip_outliers
from wardlake.operators.dedup import first_per_key
from wardlake.operators.distribution import describe
from wardlake.operators.joins import broadcast_if_small, join_skewed
from wardlake.operators.moments import paired_moments
from wardlake.storage.scratch import materialize

# The tests shown in the standard charts.
KEY_TESTS = (
    "GLUCOSE_FASTING",
    "HBA1C",
    "TOTAL_CHOLESTEROL",
    "CREATININE",
    "HEMOGLOBIN",
    "TSH",
)
PERCENTILES = {"percentile_10": 0.1, "median": 0.5, "percentile_90": 0.9}
PLAUSIBLE_AGES = (0, 120)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def with_critical_limits(lab_results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Add each test's reference limits, ``range_unit`` and an ``is_critical`` flag.

    Test names in the lookup are uppercased and deduplicated, keeping the last entry. Values exactly
    on a limit, null values and tests without limits are not critical.
    """
    normalized_ranges = lab_ranges.withColumn("test_name", upper("test_name"))
    limits = first_per_key(
        normalized_ranges, "test_name", order="row_seq DESC"
    ).selectExpr(
        "test_name",
        "unit AS range_unit",
        "normal_low",
        "normal_high",
        "critical_low",
        "critical_high",
    )
    is_critical = expr(
        "(test_value < critical_low OR test_value > critical_high) IS TRUE"
    )
    results = lab_results.drop(*limits.columns[1:])
    return results.join(broadcast_if_small(limits), "test_name", "left").withColumn(
        "is_critical", is_critical
    )


def compute_lab_statistics(lab_results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Compute exact per-test statistics of values within the critical limits, to four decimals."""
    results = _with_valid_value(lab_results, lab_ranges)
    stat_columns = ("mean", "median", "std_dev", "percentile_10", "percentile_90")
    return (
        describe(results, ["test_name"], "valid_value", PERCENTILES)
        .filter("value_count > 0")
        .selectExpr(
            "test_name",
            "row_count",
            "value_count AS valid_row_count",
            "row_count - value_count AS excluded_row_count",
            *(f"round({name}, 4) AS {name}" for name in stat_columns),
        )
    )


def compute_five_point_summary(lab_statistics: DataFrame) -> DataFrame:
    """Return box plot values per key test: three percentiles and the two midpoints between them."""
    return lab_statistics.filter(col("test_name").isin(*KEY_TESTS)).selectExpr(
        "test_name",
        "percentile_10",
        "(percentile_10 + median) / 2 AS lower_midpoint",
        "median",
        "(median + percentile_90) / 2 AS upper_midpoint",
        "percentile_90",
    )


def estimate_percentiles(lab_results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Approximate the ``compute_lab_statistics`` percentiles using a mergeable sketch.

    The relative rank error is at most 0.1%.
    """
    estimates = percentile_approx(
        "valid_value", list(PERCENTILES.values()), _SKETCH_ACCURACY
    )
    return (
        _with_valid_value(lab_results, lab_ranges)
        .filter("valid_value IS NOT NULL")
        .groupBy("test_name")
        .agg(expr("count(*) AS valid_row_count"), estimates.alias("estimates"))
        .selectExpr(
            "test_name",
            "valid_row_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
        )
    )


def compute_yearly_trends(lab_results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Compute counts, mean, median and the previous year's mean per test and collection year."""
    group_keys = ["test_name", "collection_year"]
    results = materialize(
        _with_valid_value(lab_results, lab_ranges).select(
            *group_keys, "patient_id", "valid_value"
        )
    )
    patient_counts = results.groupBy(*group_keys).agg(
        expr("count(DISTINCT patient_id) AS patient_count")
    )
    year = expr("try_cast(collection_year AS INT)")
    previous_year_window = (
        Window.partitionBy("test_name").orderBy(year).rangeBetween(-1, -1)
    )
    return (
        describe(results, group_keys, "valid_value", {"median": 0.5})
        .join(patient_counts, group_keys)
        .select(
            *group_keys,
            "row_count",
            col("value_count").alias("valid_row_count"),
            "patient_count",
            "mean",
            "median",
            when(year.isNotNull(), F.max("mean").over(previous_year_window)).alias(
                "previous_year_mean"
            ),
        )
    )


def count_results_by_range_band(
    lab_results: DataFrame, lab_ranges: DataFrame
) -> DataFrame:
    """Count results, and unit mismatches with the reference range, per test and range band."""
    band = expr("""
        CASE WHEN critical_low IS NULL AND critical_high IS NULL THEN 'no_range'
             WHEN test_value < critical_low THEN 'critical_low'
             WHEN test_value > critical_high THEN 'critical_high'
             WHEN test_value < normal_low THEN 'low'
             WHEN test_value > normal_high THEN 'high'
             ELSE 'normal'
        END AS band""")
    return (
        with_critical_limits(_filter_measured_results(lab_results), lab_ranges)
        .groupBy("test_name", band)
        .agg(
            expr("count(*) AS result_count"),
            expr("count_if(lower(test_unit) != lower(range_unit)) AS other_unit_count"),
        )
    )


def compute_sigma_clipped_intervals(
    lab_results: DataFrame, num_std_devs: float = 3.0
) -> DataFrame:
    """Derive a plausible interval for each test from its sigma-clipped values."""
    return clip_outliers(
        _filter_measured_results(lab_results), "test_name", "test_value", num_std_devs
    ).selectExpr(
        "*",
        f"mean - {num_std_devs}D * std_dev AS interval_low",
        f"mean + {num_std_devs}D * std_dev AS interval_high",
    )


def pivot_key_test_means(lab_results: DataFrame) -> DataFrame:
    """Pivot results to one row per patient, with one column of mean values per key test."""
    mean_aggs = (
        expr(f"avg(test_value) FILTER (WHERE test_name = '{test}') AS {test.lower()}")
        for test in KEY_TESTS
    )
    return (
        _filter_measured_results(lab_results)
        .filter(f"patient_id IS NOT NULL AND test_name IN {KEY_TESTS}")
        .groupBy("patient_id")
        .agg(*mean_aggs)
    )


def compute_age_correlations(
    patients: DataFrame, lab_results: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute the full correlation matrix of age and key test means, excluding nulls pairwise."""
    variables = ["age_years", *map(str.lower, KEY_TESTS)]
    pairs = list(combinations_with_replacement(variables, 2))
    symmetric_pairs_sql = (
        "array_distinct(array(array(x_name, y_name), array(y_name, x_name)))"
    )
    return (
        paired_moments(_get_test_means_with_age(patients, lab_results, as_of), pairs)
        .withColumn("pair", explode(expr(symmetric_pairs_sql)))
        .selectExpr(
            "upper(pair[0]) AS variable_a",
            "upper(pair[1]) AS variable_b",
            "pair_count",
            "correlation",
        )
    )


def fit_age_regressions(
    patients: DataFrame, lab_results: DataFrame, as_of: dt.date
) -> DataFrame:
    """Fit an OLS regression of patient means on age per key test, excluding implausible ages."""
    observations = _get_test_means_with_age(patients, lab_results, as_of).filter(
        col("age_years").between(*PLAUSIBLE_AGES)
    )
    return paired_moments(
        observations, [("age_years", test.lower()) for test in KEY_TESTS]
    ).selectExpr(
        "upper(y_name) AS test_name",
        "pair_count AS patient_count",
        "slope",
        "y_mean - slope * x_mean AS intercept",
        "correlation * correlation AS r_squared",
    )


def count_results_during_stay(
    patients: DataFrame, lab_results: DataFrame, lab_ranges: DataFrame
) -> DataFrame:
    """Count total and critical results per stay, from admission day to discharge day inclusive.

    Stays with a missing date or a discharge before admission are excluded.
    """
    stay_columns = ["patient_id", "admission_date", "discharge_date"]
    stays = materialize(
        patients.filter("admission_date <= discharge_date").select(*stay_columns)
    )
    results = with_critical_limits(lab_results, lab_ranges).select(
        "patient_id", "collection_date", "is_critical"
    )
    result_counts = (
        join_skewed(results, stays, "patient_id")
        .filter(
            "date(collection_date) BETWEEN date(admission_date) AND date(discharge_date)"
        )
        .groupBy("patient_id")
        .agg(
            expr("count(*) AS result_count"),
            expr("count_if(is_critical) AS critical_count"),
            expr(
                "min(collection_date) FILTER (WHERE is_critical) AS first_critical_date"
            ),
        )
    )
    return stays.join(result_counts, "patient_id", "left").fillna(
        0, ["result_count", "critical_count"]
    )


def _filter_measured_results(lab_results: DataFrame) -> DataFrame:
    return lab_results.filter("test_name IS NOT NULL AND test_value IS NOT NULL")


def _with_valid_value(lab_results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Return measured results with a ``valid_value`` that is null outside the critical limits."""
    flagged_results = with_critical_limits(
        _filter_measured_results(lab_results), lab_ranges
    )
    return flagged_results.withColumn(
        "valid_value", expr("IF(is_critical, NULL, test_value)")
    )


def _get_test_means_with_age(
    patients: DataFrame, lab_results: DataFrame, as_of: dt.date
) -> DataFrame:
    patient_ages = ages(patients, as_of).select("patient_id", "age_years")
    return patient_ages.join(pivot_key_test_means(lab_results), "patient_id")
