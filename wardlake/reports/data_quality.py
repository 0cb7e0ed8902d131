"""Data quality reports on how cleaning normalizes, rejects and deduplicates raw records."""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.analytics import genomics, identity
from wardlake.cleaning import profile, recipes
from wardlake.cleaning.any_table import FIX_COUNT_COLUMN, normalize_text_columns
from wardlake.cleaning.cells import CellTrace
from wardlake.cleaning.free_form_dates import recover_dates
from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources import catalog
from wardlake.sources.folder import SourceFolder
from wardlake.storage.scratch import materialize
from wardlake.tables import SourceTables

logger = logging.getLogger(__name__)


def normalize_text_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return normalized patient names and diagnosis notes, flagging repaired mojibake."""
    return _trace_source_cells(
        SourceFolder(spark, source_dir),
        (recipes.ALPHA_PATIENTS, ["first_name", "last_name"]),
        (recipes.DIAGNOSES, ["notes"]),
        clean_value=CellTrace.normalized,
        encoding_fixed=CellTrace.encoding_fixed,
    )


def normalize_any_table(
    spark: SparkSession,
    source_dir: str,
    table: str = catalog.LAB_RESULTS.name,
    columns: list[str] | None = None,
) -> DataFrame:
    """Normalize all or selected text columns of any source table, dropping its lineage columns.

    Adds a per-row ``encoding_fixes`` count and logs the total.
    """
    raw_df = SourceFolder(spark, source_dir).delivered(
        catalog.Dataset(table, StructType())
    )
    normalized_df = materialize(
        normalize_text_columns(raw_df.drop(*catalog.LINEAGE_COLUMNS), columns)
    )
    total_fixes = normalized_df.selectExpr(
        f"coalesce(sum({FIX_COUNT_COLUMN}), 0)"
    ).first()[0]
    logger.info(json.dumps({"dataset": table, FIX_COUNT_COLUMN: total_fixes}))
    return normalized_df


def parse_mixed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse birth, admission and diagnosis dates using each column's day/month order."""
    return _trace_source_cells(
        SourceFolder(spark, source_dir),
        (recipes.BETA_PATIENTS, ["date_of_birth", "admission_date"]),
        (recipes.DIAGNOSES, ["diagnosis_date"]),
        parsed=CellTrace.parsed,
    )


def normalize_boolean_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw yes/no flags alongside their parsed values (true, false or null)."""
    return _trace_source_cells(
        SourceFolder(spark, source_dir),
        (recipes.DIAGNOSES, ["is_primary"]),
        (recipes.NOTES, ["is_addendum"]),
        raw_value=CellTrace.delivered,
        flag=CellTrace.parsed,
    )


def coerce_numeric_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast test values, allele frequencies and read depths to finite numbers (null if invalid)."""
    return _trace_source_cells(
        SourceFolder(spark, source_dir),
        (recipes.LAB_RESULTS, ["test_value"]),
        (recipes.VARIANTS, ["allele_frequency", "read_depth"]),
        numeric_value=CellTrace.parsed,
    )


def parse_free_form_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return date values that fail fixed-format parsing, with the recovered date, if any."""
    rejected_df = _union_across_sources(
        SourceFolder(spark, source_dir), profile.rejected_dates
    )
    return recover_dates(rejected_df).drop("day_first", "received_at")


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls, null placeholders, unparsable values and encoding fixes per source column."""
    return _union_across_sources(
        SourceFolder(spark, source_dir), profile.column_profile
    )


def resolve_duplicates(
    spark: SparkSession, source_dir: str, recipe: recipes.Recipe = recipes.LAB_RESULTS
) -> DataFrame:
    """Report which record is kept from each set of duplicates and why. Defaults to lab results."""
    cleaned_df = SourceTables(SourceFolder(spark, source_dir)).cleaned(recipe)
    return profile.explain_deduplication(cleaned_df, recipe.duplicates)


def cross_site_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report conflicts between the two sites per patient ID, and the values lost in the merge."""
    return identity.find_site_conflicts(
        SourceTables(SourceFolder(spark, source_dir)).site_patients()
    )


def rejected_variant_calls(
    spark: SparkSession,
    source_dir: str,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
) -> DataFrame:
    """Return the variant calls that fail the reliable-call rule, with all rejection reasons."""
    calls_df = SourceTables(SourceFolder(spark, source_dir)).survivors(recipes.VARIANTS)
    return call_rule.rejections(calls_df)


def reliable_call_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare reliable calls and the oncology cohort across depth and frequency thresholds."""
    tables = SourceTables(SourceFolder(spark, source_dir))
    return genomics.sweep_thresholds(tables.survivors(recipes.VARIANTS), tables.genes())


def _trace_source_cells(
    sources: SourceFolder,
    *selections: tuple[recipes.Recipe, list[str]],
    **steps: profile.TraceStep,
) -> DataFrame:
    return union_all(
        profile.trace_cells(sources.read(recipe.dataset), recipe, column_names, **steps)
        for recipe, column_names in selections
    )


def _union_across_sources(
    sources: SourceFolder, transform: Callable[[DataFrame, recipes.Recipe], DataFrame]
) -> DataFrame:
    def transform_source(recipe: recipes.Recipe) -> DataFrame:
        return transform(sources.read(recipe.dataset), recipe)

    jobs = [partial(transform_source, recipe) for recipe in recipes.ALL_RECIPES]
    return union_all(run_concurrently(sources.spark, jobs))
