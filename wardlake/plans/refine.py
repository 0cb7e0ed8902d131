"""Jobs that build the refined zone: cleaned, deduplicated tables, each written with its audit."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics.master import build_master
from wardlake.cleaning import recipes
from wardlake.cleaning.audit import (
    Audit,
    build_master_step,
    build_source_step,
    build_unification_step,
)
from wardlake.cleaning.recipes import (
    DEFAULT_DATE_OPTIONS,
    MANUAL_ENTRY_DATE_OPTIONS,
    DateOptions,
)
from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources.folder import SourceFolder
from wardlake.storage import lake as layout
from wardlake.storage.lake import REFINED_TABLES, Lake, RefinedTable
from wardlake.tables import (
    PATIENT_MASTER_INPUTS,
    CLEANING_SPECS_BY_TABLE,
    LakeTables,
    SourceTables,
)


def build_refined_zone(
    sources: SourceFolder,
    lake: Lake,
    tables: Sequence[RefinedTable] = REFINED_TABLES,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> dict[str, Audit]:
    """Overwrite the given refined tables and return the audits keyed by dataset.

    Each source is scanned once. The patient master is built last, from the persisted tables.
    """

    def build_table(table: RefinedTable) -> list[Audit]:
        if table == layout.PATIENTS:
            return _build_patients(sources, lake, dates)
        recipe = CLEANING_SPECS_BY_TABLE[table].with_dates(dates)
        audit = _store_records(sources, lake, recipe, call_rule)
        if table == layout.VARIANTS:
            calls_df = lake.records(recipe.dataset).read()
            lake.refined(table).replace(calls_df.filter(call_rule.is_reliable()))
        return [audit]

    jobs = [
        partial(build_table, table)
        for table in tables
        if table != layout.PATIENT_MASTER
    ]
    audits = [
        audit for result in run_concurrently(lake.spark, jobs) for audit in result
    ]
    if layout.PATIENT_MASTER in tables:
        master_df = build_master(*LakeTables(lake).several(*PATIENT_MASTER_INPUTS))
        audits.append(
            build_master_step(master_df).store(
                lake.refined(layout.PATIENT_MASTER), lake
            )
        )
    return {audit.dataset: audit for audit in audits}


def ensure_refined(
    sources: SourceFolder, lake: Lake, tables: Sequence[RefinedTable]
) -> None:
    """Build any of the given refined tables that are missing or incomplete."""
    missing_tables = [
        table for table in tables if not lake.refined(table).is_complete()
    ]
    build_refined_zone(sources, lake, missing_tables)


def refine_alpha_patients(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Clean site Alpha's flat patient records into the common schema, one row per patient."""
    return _refine_site(spark, source_dir, lake_dir, recipes.ALPHA_PATIENTS, dates)


def refine_beta_patients(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Clean site Beta's nested patient records into the common schema, one row per patient."""
    return _refine_site(spark, source_dir, lake_dir, recipes.BETA_PATIENTS, dates)


def refine_delta_patients(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = MANUAL_ENTRY_DATE_OPTIONS,
) -> DataFrame:
    """Clean and write site Delta's manually entered patient records.

    The default date options handle day-first admission and discharge dates and free-form dates.
    """
    lake = Lake.at(spark, lake_dir)
    recipe = recipes.DELTA_PATIENTS.with_dates(dates)
    step = build_source_step(
        SourceFolder(spark, source_dir).read(recipe.dataset), recipe
    )
    table = lake.refined(layout.DELTA_PATIENTS)
    replace(step, columns=recipes.PATIENT_COLUMNS).store(table, lake)
    return table.read()


def unify_patients(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Merge the Alpha and Beta patients into one refined table.

    Keeps the most complete record for each patient, preferring Alpha on a tie.
    """
    return _refine_table(spark, source_dir, lake_dir, layout.PATIENTS, dates)


def refine_lab_results(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Write cleaned lab results, deduplicated by ID and partitioned by collection year."""
    return _refine_table(spark, source_dir, lake_dir, layout.LAB_RESULTS, dates)


def refine_diagnoses(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Write cleaned diagnoses, deduplicated by ID. Diagnosis codes are not reformatted."""
    return _refine_table(spark, source_dir, lake_dir, layout.DIAGNOSES, dates)


def refine_medications(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Write cleaned medications, deduplicated by ID, with lowercase route, frequency and status."""
    return _refine_table(spark, source_dir, lake_dir, layout.MEDICATIONS, dates)


def refine_genomics_variants(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Keep the most complete record per variant call, then write those that pass ``call_rule``."""
    return _refine_table(spark, source_dir, lake_dir, layout.VARIANTS, dates, call_rule)


def refine_clinical_notes(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Write cleaned clinical note metadata, deduplicated by ID."""
    return _refine_table(spark, source_dir, lake_dir, layout.NOTES, dates)


def patient_master(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one wide row per patient with demographics and aggregates from each clinical source.

    Reads directly from the sources, so only the columns the patient master needs are cleaned.
    """
    tables = SourceTables(SourceFolder(spark, source_dir))
    lake = Lake.at(spark, lake_dir)
    build_master_step(tables.patient_master()).store(
        lake.refined(layout.PATIENT_MASTER), lake
    )
    return lake.refined(layout.PATIENT_MASTER).read()


def _refine_table(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None,
    table: RefinedTable,
    dates: DateOptions,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
) -> DataFrame:
    lake = Lake.at(spark, lake_dir)
    build_refined_zone(SourceFolder(spark, source_dir), lake, [table], call_rule, dates)
    return lake.refined(table).read()


def _refine_site(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None,
    recipe: recipes.Recipe,
    dates: DateOptions,
) -> DataFrame:
    lake = Lake.at(spark, lake_dir)
    _store_records(SourceFolder(spark, source_dir), lake, recipe.with_dates(dates))
    return lake.records(recipe.dataset).read().select(*recipes.PATIENT_COLUMNS)


def _build_patients(
    sources: SourceFolder, lake: Lake, dates: DateOptions
) -> list[Audit]:
    site_recipes = [recipe.with_dates(dates) for recipe in recipes.SITE_RECIPES]
    audits = run_concurrently(
        lake.spark,
        [partial(_store_records, sources, lake, recipe) for recipe in site_recipes],
    )
    patients_df = union_all(
        lake.records(recipe.dataset).read() for recipe in site_recipes
    )
    return [
        *audits,
        build_unification_step(patients_df).store(lake.refined(layout.PATIENTS), lake),
    ]


def _store_records(
    sources: SourceFolder,
    lake: Lake,
    recipe: recipes.Recipe,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
) -> Audit:
    step = build_source_step(sources.read(recipe.dataset), recipe, call_rule)
    return step.store(lake.records(recipe.dataset), lake)
