"""Data quality report and integration audits, computed without rewriting the refined zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.cleaning.audit import (
    COUNTERS,
    ISSUE_NAMES,
    Audit,
    AuditedStep,
    build_master_step,
    build_source_step,
    build_unification_step,
)
from wardlake.cleaning.recipes import ALL_RECIPES, Recipe
from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources.folder import SourceFolder
from wardlake.storage.json_output import utc_now, write_document
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize
from wardlake.tables import SourceTables

REPORT_FILE_NAME = "data_quality_report.json"


def write_quality_report(
    lake: Lake, audits: Sequence[Audit], call_rule: ReliableCallRule
) -> None:
    """Write the source audits, their totals and the reliable-call rule to one JSON document."""
    totals = {
        ISSUE_NAMES.get(counter, counter): sum(
            audit.counters[counter] for audit in audits
        )
        for counter in COUNTERS
    }
    report = {
        "generated_at": utc_now(),
        "reliable_call_definition": call_rule.describe(),
        "datasets": [audit.as_record() for audit in audits],
        "totals": totals,
    }
    write_document(lake.spark, lake.path("quality", REPORT_FILE_NAME), report)


def quality_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
) -> DataFrame:
    """Write the data quality report and return its metrics per source, plus a 'total' row.

    Metrics cover input and output rows, duplicates, null values and encoding fixes.
    """
    sources = SourceFolder(spark, source_dir)
    lake = Lake.at(spark, lake_dir)

    def build_step(recipe: Recipe) -> AuditedStep:
        return build_source_step(sources.read(recipe.dataset), recipe, call_rule)

    steps = run_concurrently(
        spark, [partial(build_step, recipe) for recipe in ALL_RECIPES]
    )
    metrics_df, audits = _compute_audit_metrics(steps)
    write_quality_report(lake, audits, call_rule)
    sum_exprs = (F.sum(counter).alias(counter) for counter in COUNTERS)
    return metrics_df.rollup("dataset").agg(*sum_exprs).fillna({"dataset": "total"})


def integration_audit(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Audit the cross-site patient merge and the patient master, returning one row for each."""
    tables = SourceTables(SourceFolder(spark, source_dir))
    lake = Lake.at(spark, lake_dir)
    steps = [
        build_unification_step(tables.site_patients()),
        build_master_step(tables.patient_master()),
    ]
    metrics_df, audits = _compute_audit_metrics(steps)
    for audit in audits:
        audit.emit(lake)
    return metrics_df


def _compute_audit_metrics(
    steps: Sequence[AuditedStep],
) -> tuple[DataFrame, list[Audit]]:
    """Return a materialized DataFrame with one metrics row per step, and the matching audits."""
    metrics_df = materialize(union_all(step.figures() for step in steps))
    metrics_by_dataset = {row.dataset: row.asDict() for row in metrics_df.collect()}
    return metrics_df, [step.audit(metrics_by_dataset[step.dataset]) for step in steps]
