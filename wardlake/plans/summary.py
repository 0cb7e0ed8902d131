"""Jobs that publish the analytics summary to the consumption zone.

Metrics are written to one JSON document and one table. The underlying record lists grow with the
number of patients, so each is written to a JSON Lines directory that the document references.
"""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardlake.analytics import anomalies, chapters, demographics, labs, risk
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.operators.joins import union_all
from wardlake.plans.refine import ensure_refined
from wardlake.session import run_concurrently
from wardlake.sources.catalog import REFERENCE_DATASETS, Dataset
from wardlake.sources.folder import SourceFolder
from wardlake.storage import lake as layout
from wardlake.storage.json_output import utc_now, write_document, write_records
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize
from wardlake.tables import (
    PATIENT_MASTER_INPUTS,
    ClinicalTables,
    LakeTables,
    open_tables,
)

SUMMARY_FILE_NAME = "analytics_summary.json"
METRICS_TABLE = "summary_figures"
PATIENT_CHAPTERS_TABLE = "patient_chapters"

_COUNTED_TABLES = (
    layout.PATIENTS,
    layout.PATIENT_MASTER,
    layout.LAB_RESULTS,
    layout.DIAGNOSES,
    layout.VARIANTS,
)


def analytics_summary(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build any missing refined tables, publish the summary and return its metrics.

    Returns one row per ``section``, ``item`` and ``metric``, covering demographics, sites, lab
    statistics, ICD-10 chapters, risk cohorts, anomalies and table row counts.
    """
    sources = SourceFolder(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    setup_jobs = [
        partial(
            ensure_refined,
            sources,
            lake,
            (*PATIENT_MASTER_INPUTS, layout.PATIENT_MASTER),
        ),
        partial(store_lookups, sources, lake),
    ]
    run_concurrently(spark, setup_jobs)
    publish_summary(lake, as_of)
    return lake.consumption(METRICS_TABLE).read()


def anomaly_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the records flagged by each anomaly rule and return per-rule and total counts."""
    return publish_anomalies(
        open_tables(spark, source_dir), Lake.at(spark, lake_dir), as_of
    )


def store_lookups(sources: SourceFolder, lake: Lake) -> None:
    """Copy the current lookup tables into the lake so it can be analysed without the sources."""

    def write_lookup(dataset: Dataset) -> None:
        lake.reference(dataset).replace(sources.read(dataset))

    run_concurrently(
        lake.spark, [partial(write_lookup, dataset) for dataset in REFERENCE_DATASETS]
    )


def publish_summary(lake: Lake, as_of: dt.date) -> None:
    """Rebuild and overwrite the summary and its record lists from the refined and lookup tables."""
    tables = LakeTables(lake)
    section_jobs = [
        partial(_lab_metrics, tables),
        partial(_anomaly_metrics, tables, lake, as_of),
        partial(_chapter_metrics, tables, lake),
        partial(_diabetes_metrics, tables, lake),
        partial(_oncology_metrics, tables, lake),
        partial(_patient_metrics, tables, as_of),
        partial(_row_count_metrics, tables),
    ]
    metrics_table = lake.consumption(METRICS_TABLE)
    metrics_table.replace(
        union_all(run_concurrently(lake.spark, section_jobs)).hint("rebalance")
    )
    rules = {
        **{
            name: {"description": description, "records": f"risk/{name}"}
            for name, description in risk.COHORT_DESCRIPTIONS.items()
        },
        **_describe_anomaly_rules(),
    }
    summary = {
        "generated_at": utc_now(),
        "as_of": as_of.isoformat(),
        "rules": rules,
        PATIENT_CHAPTERS_TABLE: {"records": PATIENT_CHAPTERS_TABLE},
        "figures": metrics_table.read().orderBy("section", "item", "metric"),
    }
    write_document(lake.spark, lake.path("consumption", SUMMARY_FILE_NAME), summary)


def publish_anomalies(tables: ClinicalTables, lake: Lake, as_of: dt.date) -> DataFrame:
    """Write each anomaly rule's flagged records and description, and return the counts.

    Each input table is scanned once.
    """

    def write_anomalies(
        flagged_df: DataFrame, rules: tuple[anomalies.AnomalyRule, ...]
    ) -> DataFrame:
        flagged_df = materialize(flagged_df)
        for rule in rules:
            write_records(
                rule.records(flagged_df),
                lake.path("consumption", "anomalies", rule.name),
            )
        return flagged_df

    def publish_patient_anomalies() -> DataFrame:
        flagged_df = anomalies.find_patient_anomalies(tables.patients(), as_of)
        return write_anomalies(flagged_df, anomalies.PATIENT_RULES)

    def publish_lab_anomalies() -> DataFrame:
        flagged_df = anomalies.find_lab_anomalies(
            tables.lab_results(), tables.lab_ranges()
        )
        return write_anomalies(flagged_df, anomalies.LAB_RULES)

    flagged_dfs = run_concurrently(
        lake.spark, [publish_patient_anomalies, publish_lab_anomalies]
    )
    rules_path = lake.path("consumption", "anomalies", "rules.json")
    write_document(lake.spark, rules_path, _describe_anomaly_rules())
    return anomalies.counts(*flagged_dfs)


def read_summary_section(
    lake: Lake, section: str, item_alias: str, *metrics: str
) -> DataFrame:
    """Read a summary section, pivoted to one row per item and one column per metric."""
    df = lake.consumption(METRICS_TABLE).read().filter(col("section") == section)
    return (
        df.groupBy(col("item").alias(item_alias))
        .pivot("metric", list(metrics))
        .max("value")
    )


def _describe_anomaly_rules() -> dict[str, dict[str, str]]:
    return {
        rule.name: {
            "description": rule.description,
            "records": f"anomalies/{rule.name}",
        }
        for rule in anomalies.ALL_RULES
    }


def _unpivot_metrics(
    section: str, item_col: Column, df: DataFrame, *metrics: str
) -> DataFrame:
    metric_cols = [expr(f"double({metric}) AS {metric}") for metric in metrics]
    wide_df = df.select(
        lit(section).alias("section"), item_col.alias("item"), *metric_cols
    )
    return wide_df.unpivot(["section", "item"], None, "metric", "value")


def _patient_metrics(tables: ClinicalTables, as_of: dt.date) -> DataFrame:
    demographics_df = demographics.summarize_demographics(tables.patients(), as_of)
    site_counts_df = demographics.count_patients_by_site(tables.patients())
    return union_all(
        [
            _unpivot_metrics(
                "demographics", lit("all"), demographics_df, *demographics_df.columns
            ),
            _unpivot_metrics("sites", col("site"), site_counts_df, "patient_count"),
        ]
    )


def _lab_metrics(tables: ClinicalTables) -> DataFrame:
    stats_df = labs.compute_lab_statistics(tables.lab_results(), tables.lab_ranges())
    return _unpivot_metrics(
        "lab_statistics", col("test_name"), stats_df, *stats_df.columns[1:]
    )


def _chapter_metrics(tables: ClinicalTables, lake: Lake) -> DataFrame:
    mapped_df = chapters.with_chapters(tables.diagnoses(), tables.chapters())
    write_records(
        chapters.collect_chapters_per_patient(mapped_df),
        lake.path("consumption", PATIENT_CHAPTERS_TABLE),
    )
    counts_df = chapters.count_diagnoses_by_chapter(mapped_df)
    return _unpivot_metrics(
        "chapters", col("chapter_name"), counts_df, "diagnosis_count"
    )


def _anomaly_metrics(tables: ClinicalTables, lake: Lake, as_of: dt.date) -> DataFrame:
    counts_df = publish_anomalies(tables, lake, as_of)
    return _unpivot_metrics("anomalies", col("rule"), counts_df, "record_count")


def _diabetes_metrics(tables: ClinicalTables, lake: Lake) -> DataFrame:
    cohort_df = risk.build_diabetes_cohort(tables.lab_results(), tables.lab_ranges())
    return _cohort_metrics(lake, "high_risk_diabetes", cohort_df)


def _oncology_metrics(tables: ClinicalTables, lake: Lake) -> DataFrame:
    cohort_df = risk.build_oncology_cohort(tables.variants(), tables.genes())
    return _cohort_metrics(lake, "high_risk_oncology", cohort_df)


def _cohort_metrics(lake: Lake, cohort_name: str, cohort_df: DataFrame) -> DataFrame:
    cohort_df = materialize(cohort_df)
    write_records(cohort_df, lake.path("consumption", "risk", cohort_name))
    count_df = cohort_df.selectExpr("count(patient_id) AS affected_patient_count")
    return _unpivot_metrics("risk", lit(cohort_name), count_df, *count_df.columns)


def _row_count_metrics(tables: ClinicalTables) -> DataFrame:
    row_counts_df = union_all(
        tables.refined(table).selectExpr(
            f"'{table.name}' AS name", "count(*) AS row_count"
        )
        for table in _COUNTED_TABLES
    )
    return _unpivot_metrics("source_summary", col("name"), row_counts_df, "row_count")
