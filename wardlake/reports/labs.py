"""Reports on laboratory results."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import labs
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.tables import open_tables


def lab_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, dispersion and percentiles per test, excluding critical values."""
    tables = open_tables(spark, data_dir)
    return labs.compute_lab_statistics(tables.lab_results(), tables.lab_ranges())


def key_lab_five_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the box plot five-number summary for each of the six key tests."""
    tables = open_tables(spark, data_dir)
    key_labs_df = tables.lab_results().filter(f"test_name IN {labs.KEY_TESTS}")
    return labs.compute_five_point_summary(
        labs.compute_lab_statistics(key_labs_df, tables.lab_ranges())
    )


def approx_lab_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each test in a single aggregation."""
    tables = open_tables(spark, data_dir)
    return labs.estimate_percentiles(tables.lab_results(), tables.lab_ranges())


def lab_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in result counts and values for each test."""
    tables = open_tables(spark, data_dir)
    return labs.compute_yearly_trends(tables.lab_results(), tables.lab_ranges())


def lab_range_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per normal and critical band, showing outliers explained by unit mismatches."""
    tables = open_tables(spark, data_dir)
    return labs.count_results_by_range_band(tables.lab_results(), tables.lab_ranges())


def clipped_lab_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a plausible interval per test by sigma clipping, even without configured limits."""
    return labs.compute_sigma_clipped_intervals(
        open_tables(spark, data_dir).lab_results()
    )


def patient_lab_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each patient's mean values for the six key tests into one column per test."""
    return labs.pivot_key_test_means(open_tables(spark, data_dir).lab_results())


def age_lab_correlation(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute correlations among age and per-patient key test means, one row per ordered pair."""
    tables = open_tables(spark, data_dir)
    return labs.compute_age_correlations(tables.patients(), tables.lab_results(), as_of)


def lab_age_regression(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a linear regression of each key test on patient age."""
    tables = open_tables(spark, data_dir)
    return labs.fit_age_regressions(tables.patients(), tables.lab_results(), as_of)


def critical_labs_during_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and critical lab results collected during each patient's hospital stay."""
    tables = open_tables(spark, data_dir)
    return labs.count_results_during_stay(
        tables.patients(), tables.lab_results(), tables.lab_ranges()
    )
