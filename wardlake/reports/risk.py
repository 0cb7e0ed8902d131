"""Reports on high-risk patient cohorts and data anomalies."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import anomalies, labs, risk
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.models.diabetes import predict_risk
from wardlake.tables import open_tables


def high_risk_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with a fasting glucose or HbA1c result above its critical high limit."""
    tables = open_tables(spark, data_dir)
    return risk.build_diabetes_cohort(tables.lab_results(), tables.lab_ranges())


def high_risk_oncology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with a reliable pathogenic call in a tracked gene, and associated cancers."""
    tables = open_tables(spark, data_dir)
    return risk.build_oncology_cohort(tables.variants(), tables.genes())


def cancer_risk_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patients and variant calls contributing to genetic risk per cancer type."""
    tables = open_tables(spark, data_dir)
    return risk.compute_burden_by_cancer(tables.variants(), tables.genes())


def cohort_active_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active medications in each risk cohort."""
    tables = open_tables(spark, data_dir)
    cohorts = {
        "diabetes": risk.build_diabetes_cohort(
            tables.lab_results(), tables.lab_ranges()
        ),
        "oncology": risk.build_oncology_cohort(tables.variants(), tables.genes()),
    }
    return risk.summarize_active_medications(cohorts, tables.medications())


def site_risk_scorecard(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare hospital sites by their diabetes cohort, oncology cohort and data anomaly rates."""
    tables = open_tables(spark, data_dir)
    return risk.build_site_scorecard(
        tables.patients(),
        tables.lab_results(),
        tables.variants(),
        tables.lab_ranges(),
        tables.genes(),
        as_of,
    )


def predict_diabetes_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each registered patient's probability of being in the diabetes cohort.

    Features come from patient data other than the results that define the cohort.
    """
    tables = open_tables(spark, data_dir)
    return predict_risk(
        tables.patients(),
        tables.lab_results(),
        tables.diagnoses(),
        tables.medications(),
        tables.lab_ranges(),
    )


def anomaly_age_out_of_bounds(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return patients whose age on ``as_of`` is below 0 or above 120 years."""
    patients_df = anomalies.with_age(open_tables(spark, data_dir).patients(), as_of)
    return anomalies.AGE_OUT_OF_BOUNDS.violations(patients_df)


def anomaly_discharge_before_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose discharge date is before their admission date."""
    return anomalies.DISCHARGE_BEFORE_ADMISSION.violations(
        open_tables(spark, data_dir).patients()
    )


def anomaly_negative_lab_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results with a negative value, regardless of test type."""
    return anomalies.NEGATIVE_LAB_VALUE.violations(
        open_tables(spark, data_dir).lab_results()
    )


def anomaly_lab_outside_critical_bounds(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return lab results strictly outside their test's critical limits."""
    tables = open_tables(spark, data_dir)
    labs_with_limits_df = labs.with_critical_limits(
        tables.lab_results(), tables.lab_ranges()
    )
    return anomalies.LAB_OUTSIDE_CRITICAL_BOUNDS.violations(labs_with_limits_df)
