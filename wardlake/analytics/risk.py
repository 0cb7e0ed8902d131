"""Diabetes and oncology risk cohorts, with breakdowns by cancer, drug and site."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, count_if, explode, expr, lit

from wardlake.analytics import anomalies
from wardlake.analytics.demographics import site_label
from wardlake.analytics.genomics import is_classified_pathogenic
from wardlake.analytics.labs import with_critical_limits
from wardlake.functions.text import collect_sorted_set
from wardlake.operators.dedup import first_per_key
from wardlake.operators.grouping import aggregate_per_id
from wardlake.operators.joins import broadcast_if_small, join_skewed, union_all
from wardlake.storage.scratch import materialize

DIABETES_TESTS = ("GLUCOSE_FASTING", "HBA1C")

COHORT_DESCRIPTIONS = {
    "high_risk_diabetes": "A fasting glucose or HbA1c result exceeds its critical high limit.",
    "high_risk_oncology": "A reliable call in a tracked gene is pathogenic or likely pathogenic.",
}


def meets_diabetes_criteria() -> Column:
    """Return the diabetes cohort predicate for lab results joined to their critical limits."""
    return expr(f"test_name IN {DIABETES_TESTS} AND test_value > critical_high")


def build_diabetes_cohort(lab_results: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Return patients with critically high diabetes tests, with the test names and max value."""
    return (
        with_critical_limits(lab_results, lab_ranges)
        .filter(meets_diabetes_criteria())
        .groupBy("patient_id")
        .agg(
            collect_sorted_set("test_name").alias("triggered_tests"),
            expr("max(test_value) AS max_observed_value"),
        )
    )


def build_oncology_cohort(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Return patients with pathogenic calls in tracked genes, with the genes and their cancers."""
    return aggregate_per_id(
        _find_risk_variants(variants, genes),
        "patient_id",
        collect_sorted_set("gene").alias("pathogenic_genes"),
        expr("count(variant_id) AS variant_count"),
        expr(
            "sort_array(array_distinct(flatten(collect_set(cancers)))) AS associated_cancers"
        ),
    )


def compute_burden_by_cancer(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Aggregate risk variants by cancer into a patient count, variant count and gene list."""
    return (
        _find_risk_variants(variants, genes)
        .withColumn("cancer", explode("cancers"))
        .groupBy("cancer")
        .agg(
            expr("count(DISTINCT patient_id) AS patient_count"),
            expr("count(variant_id) AS variant_count"),
            collect_sorted_set("gene").alias("genes"),
        )
    )


def summarize_active_medications(
    cohorts: dict[str, DataFrame], medications: DataFrame
) -> DataFrame:
    """Return active prescription count, patient count and cohort share by cohort and drug."""
    members_df = materialize(
        union_all(
            patients.select(lit(name).alias("cohort"), "patient_id")
            for name, patients in cohorts.items()
        ).filter("patient_id IS NOT NULL")
    )
    active_df = medications.filter(
        "status = 'active' AND medication_name IS NOT NULL"
    ).selectExpr("patient_id", "lower(medication_name) AS medication")
    return (
        join_skewed(active_df, members_df, "patient_id")
        .groupBy("cohort", "medication")
        .agg(
            expr("count(*) AS prescription_count"),
            expr("count(DISTINCT patient_id) AS patient_count"),
        )
        # The broadcast side has one row per cohort.
        .join(broadcast(members_df.groupBy("cohort").count()), "cohort")
        .withColumn("cohort_share", expr("patient_count / count"))
        .drop("count")
    )


def build_site_scorecard(
    patients: DataFrame,
    lab_results: DataFrame,
    variants: DataFrame,
    lab_ranges: DataFrame,
    genes: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Count the patients in each risk cohort and those with data anomalies, by hospital site.

    Lab results and variant calls are reduced to one row per affected patient before the joins.
    """
    is_diabetes_risk = meets_diabetes_criteria()
    is_lab_anomaly = anomalies.violates_any_rule(anomalies.LAB_RULES)
    lab_flags_df = (
        with_critical_limits(lab_results, lab_ranges)
        .filter(is_diabetes_risk | is_lab_anomaly)
        .groupBy("patient_id")
        .agg(
            bool_or(is_diabetes_risk).alias("diabetes"),
            bool_or(is_lab_anomaly).alias("lab_anomaly"),
        )
    )
    carriers_df = _find_risk_variants(variants, genes).selectExpr(
        "patient_id", "true AS oncology"
    )
    return (
        anomalies.with_age(patients, as_of)
        .join(lab_flags_df, "patient_id", "left")
        .join(carriers_df.distinct(), "patient_id", "left")
        .groupBy(site_label())
        .agg(
            expr("count(*) AS patient_count"),
            expr("count_if(diabetes) AS diabetes_risk_count"),
            expr("count_if(oncology) AS oncology_risk_count"),
            expr("count_if(diabetes AND oncology) AS both_risks_count"),
            count_if(anomalies.violates_any_rule(anomalies.PATIENT_RULES)).alias(
                "record_anomaly_count"
            ),
            expr("count_if(lab_anomaly) AS lab_anomaly_count"),
        )
    )


def _find_risk_variants(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Return pathogenic calls in tracked genes, each with its gene's distinct ``cancers``."""
    tracked_genes_df = first_per_key(genes, "gene", order="row_seq DESC").selectExpr(
        "gene", "array_distinct(array_compact(associated_cancers)) AS cancers"
    )
    pathogenic_df = variants.filter(is_classified_pathogenic()).select(
        "variant_id", "patient_id", "gene"
    )
    return pathogenic_df.join(broadcast_if_small(tracked_genes_df), "gene")
