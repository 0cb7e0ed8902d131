"""Reports on patients: demographics, per-source summaries, identity resolution and segmentation."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import demographics, identity, linkage, master, notes
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.models.segments import segment_patients
from wardlake.tables import PATIENT_MASTER_INPUTS, CLEANING_SPECS_BY_TABLE, open_tables


def patient_ages(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each registered patient's age on ``as_of``, in whole days and in years."""
    return demographics.ages(open_tables(spark, data_dir).patients(), as_of)


def demographics_summary(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the count, age and sex distribution of registered patients in one row."""
    return demographics.summarize_demographics(
        open_tables(spark, data_dir).patients(), as_of
    )


def age_histogram(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Count registered patients in 30 equal-width age bins, and include the mean and median age."""
    return demographics.compute_age_histogram(
        open_tables(spark, data_dir).patients(), as_of
    )


def site_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of registered patients per hospital site."""
    counts_df = demographics.count_patients_by_site(
        open_tables(spark, data_dir).patients()
    )
    return demographics.with_site_percentages(counts_df)


def patient_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lab results to one row per patient."""
    return master.summarize_labs(open_tables(spark, data_dir).lab_results())


def patient_diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate diagnoses to one row per patient."""
    return master.summarize_diagnoses(open_tables(spark, data_dir).diagnoses())


def patient_medication_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate medications to one row per patient."""
    return master.summarize_medications(open_tables(spark, data_dir).medications())


def patient_genomics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reliable variant calls to one row per patient."""
    return master.summarize_variants(open_tables(spark, data_dir).variants())


def patient_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients by the sources they appear in, to identify records without demographics."""
    return master.compute_source_coverage(
        *open_tables(spark, data_dir).several(*PATIENT_MASTER_INPUTS)
    )


def unlinked_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a missing or unregistered patient ID in each clinical table."""
    tables = open_tables(spark, data_dir)
    dfs_by_table = {
        table.name: tables.refined(table) for table in CLEANING_SPECS_BY_TABLE
    }
    return master.count_unlinked_records(tables.patients(), dfs_by_table)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by their utilization of each type of care."""
    return segment_patients(open_tables(spark, data_dir).patient_master())


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs of the same person by date of birth and transitively shared contact details."""
    return identity.cluster_patients_by_contact(open_tables(spark, data_dir).patients())


def fuzzy_patient_linkage(
    spark: SparkSession, data_dir: str, min_score: float = linkage.MIN_SCORE
) -> DataFrame:
    """Return scored pairs of likely duplicate patients, allowing for typos and shifted dates."""
    return linkage.find_probable_matches(
        open_tables(spark, data_dir).patients(), min_score
    )


def note_addendum_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each clinical note to the root note of its addendum thread."""
    return notes.resolve_addendum_threads(open_tables(spark, data_dir).notes())
