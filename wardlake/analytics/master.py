"""Per-patient summaries of each source, and the patient master table that combines them.

Refined tables are deduplicated by record id, so a plain count equals a distinct count. Every
aggregate here supports map-side partial aggregation: even a hot key with a third of all rows
shuffles only one row per task, and the collected sets are bounded by the cardinality of sites,
tests, codes, drugs and genes.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, explode, expr, lit

from wardlake.analytics.genomics import is_classified_pathogenic
from wardlake.cleaning.recipes import PATIENT_COLUMNS
from wardlake.functions.text import concat_distinct
from wardlake.operators.grouping import aggregate_per_id
from wardlake.operators.joins import union_all

COVERAGE_FLAGS = (
    "has_demographics",
    "has_labs",
    "has_diagnoses",
    "has_medications",
    "has_variants",
)


def summarize_labs(lab_results: DataFrame) -> DataFrame:
    """Aggregate result and distinct test counts, overall mean, latest date and sites by patient."""
    return aggregate_per_id(
        lab_results,
        "patient_id",
        expr("count(lab_result_id) AS lab_result_count"),
        expr("bigint(size(collect_set(test_name))) AS distinct_lab_tests"),
        expr("avg(test_value) AS avg_lab_value"),
        expr("max(collection_date) AS latest_lab_date"),
        concat_distinct("site").alias("lab_sites"),
    )


def summarize_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Aggregate total and primary diagnosis counts, latest date and codes by patient."""
    return aggregate_per_id(
        diagnoses,
        "patient_id",
        expr("count(diagnosis_id) AS diagnosis_count"),
        expr("count_if(is_primary) AS primary_diagnosis_count"),
        expr("max(diagnosis_date) AS latest_diagnosis_date"),
        concat_distinct("icd10_code").alias("diagnosis_codes"),
    )


def summarize_medications(medications: DataFrame) -> DataFrame:
    """Aggregate total and active prescription counts, latest start date and drugs by patient."""
    return aggregate_per_id(
        medications,
        "patient_id",
        expr("count(medication_id) AS medication_count"),
        expr("count_if(status = 'active') AS active_medication_count"),
        expr("max(start_date) AS latest_medication_start_date"),
        concat_distinct("medication_name").alias("medications"),
    )


def summarize_variants(variants: DataFrame) -> DataFrame:
    """Aggregate reliable and pathogenic call counts, latest sample date and genes by patient."""
    return aggregate_per_id(
        variants,
        "patient_id",
        expr("count(variant_id) AS reliable_variant_count"),
        count_if(is_classified_pathogenic()).alias("pathogenic_variant_count"),
        expr("max(sample_date) AS latest_genomics_sample_date"),
        concat_distinct("gene").alias("genes_detected"),
    )


def build_master(
    patients: DataFrame,
    lab_results: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Return one row per patient found in any table, with nulls for sources that lack the patient.

    The five unioned DataFrames are each unique on the patient id and share no other column. A union
    and one aggregation is therefore equivalent to four full outer joins, with a single shuffle.
    """
    unioned_df = union_all(
        [
            patients.select(*PATIENT_COLUMNS),
            summarize_labs(lab_results),
            summarize_diagnoses(diagnoses),
            summarize_medications(medications),
            summarize_variants(variants),
        ]
    )
    agg_exprs = (
        f"any_value({name}, true) AS {name}" for name in unioned_df.columns[1:]
    )
    identified_df = unioned_df.filter("patient_id IS NOT NULL")
    master_df = aggregate_per_id(identified_df, "patient_id", *map(expr, agg_exprs))
    return master_df.withColumn(
        "has_patient_demographics", expr("source_dataset IS NOT NULL")
    )


def compute_source_coverage(
    patients: DataFrame,
    lab_results: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Count patients by the combination of sources they appear in."""
    tables = (patients, lab_results, diagnoses, medications, variants)
    patient_sources_df = union_all(
        table.selectExpr("patient_id", f"{1 << bit} AS source")
        for bit, table in enumerate(tables)
    )
    flags = (
        f"bit_get(sources, {bit}) = 1 AS {name}"
        for bit, name in enumerate(COVERAGE_FLAGS)
    )
    return (
        patient_sources_df.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(expr("bit_or(source) AS sources"))
        .groupBy(*map(expr, flags))
        .agg(expr("count(*) AS patient_count"))
    )


def count_unlinked_records(
    patients: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's total rows and its rows with a null or unregistered patient id.

    The patient master excludes null ids, and includes unregistered ids without demographics.
    """
    labeled_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "patient_id", "1L AS count")
        for name, df in tables.items()
    ]
    # Add a zero-count row per table so that empty tables still appear in the result.
    zero_counts_df = patients.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("table_name"), expr("0L AS count")
    )
    per_patient_df = (
        union_all([*labeled_dfs, zero_counts_df])
        .groupBy("table_name", "patient_id")
        .agg(expr("sum(count) AS count"))
    )
    return (
        per_patient_df.join(
            patients.selectExpr("patient_id", "true AS known"), "patient_id", "left"
        )
        .withColumn("unregistered", expr("patient_id IS NOT NULL AND known IS NULL"))
        .groupBy("table_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(patient_id IS NULL, count, 0)) AS rows_without_patient"),
            expr("sum(IF(unregistered, count, 0)) AS rows_of_unregistered"),
            expr("count_if(unregistered) AS unregistered_patients"),
        )
    )
