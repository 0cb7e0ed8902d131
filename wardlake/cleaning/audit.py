"""Audit records with the input and output row counts and data quality issues of each step."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from wardlake.cleaning import recipes
from wardlake.cleaning.cells import (
    ENCODING_FIXES,
    ISSUE_COUNT_COLUMNS,
    NULL_CELLS,
    clean,
)
from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.operators.dedup import COPY_COUNT_COLUMN, null_cells
from wardlake.storage.json_output import utc_now, write_document
from wardlake.storage.lake import PATIENT_MASTER, PATIENTS, Lake
from wardlake.storage.table import Table

logger = logging.getLogger(__name__)

# Maps each issue counter to its key in the JSON output.
ISSUE_NAMES = {
    "duplicates": "duplicates",
    "null_cells": "nulls",
    "encoding_fixes": "encoding",
}
COUNTERS = ("rows_in", "rows_out", *ISSUE_NAMES)


@dataclass(frozen=True)
class Audit:
    """The ``COUNTERS`` values for one dataset, plus any dataset-specific details."""

    dataset: str
    counters: Mapping[str, int]
    details: Mapping[str, Any]
    timestamp: str = field(default_factory=utc_now)

    def as_record(self) -> dict[str, Any]:
        """Return the audit as a dict in the published JSON schema."""
        return {
            "dataset": self.dataset,
            "rows_in": self.counters["rows_in"],
            "rows_out": self.counters["rows_out"],
            "issues_found": {
                name: self.counters[issue] for issue, name in ISSUE_NAMES.items()
            },
            "processing_timestamp": self.timestamp,
            "metadata": dict(self.details),
        }

    def emit(self, lake: Lake) -> None:
        """Log the audit as one line of JSON and write it to the lake."""
        record = self.as_record()
        logger.info(json.dumps(record))
        write_document(
            lake.spark, lake.path("quality", "audits", f"{self.dataset}.json"), record
        )


@dataclass(frozen=True)
class AuditedStep:
    """A pipeline step whose output and audit are both computed from the ``tallied`` DataFrame.

    ``columns`` lists the output columns. ``metrics`` holds one aggregate expression for each of
    ``COUNTERS``; any additional metrics are reported as audit details.
    """

    dataset: str
    tallied: DataFrame
    columns: Sequence[str]
    metrics: Mapping[str, Column]
    details: Mapping[str, Any] = field(default_factory=dict)

    def figures(self) -> DataFrame:
        """Return the metrics as a single row, for auditing without writing the output."""
        return self.tallied.agg(lit(self.dataset).alias("dataset"), *self._aggregates())

    def audit(self, metric_values: Mapping[str, Any]) -> Audit:
        """Build the audit record from computed metric values."""
        extra_metrics = {
            name: metric_values[name] for name in self.metrics if name not in COUNTERS
        }
        counters = {name: metric_values[name] for name in COUNTERS}
        return Audit(self.dataset, counters, {**self.details, **extra_metrics})

    def store(self, table: Table, lake: Lake) -> Audit:
        """Overwrite ``table`` with the output and emit the audit, in one pass over the source.

        The metrics are observed after the last shuffle, the only place where Spark counts each
        task exactly once. Earlier stages are recomputed for sampling and after executor loss.
        """
        observation = Observation()
        observed_df = table.distribute(self.tallied).observe(
            observation, *self._aggregates()
        )
        helper_columns = [
            name for name in observed_df.columns if name not in self.columns
        ]
        table.replace_distributed(observed_df.drop(*helper_columns))
        audit = self.audit(observation.get)
        audit.emit(lake)
        return audit

    def _aggregates(self) -> list[Column]:
        zero = expr("0L")
        return [
            coalesce(metric, zero).alias(name) for name, metric in self.metrics.items()
        ]


def build_source_step(
    raw: DataFrame,
    recipe: recipes.Recipe,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
) -> AuditedStep:
    """Clean and deduplicate a source. For variants, ``rows_out`` counts only reliable calls."""
    cleaned_df = clean(raw, recipe, count_issues=True)
    is_valid, details = lit(True), {}
    if recipe.dataset == recipes.VARIANTS.dataset:
        is_valid = call_rule.is_reliable()
        details = {"reliable_call_rule": call_rule.version}
    metrics = {
        "rows_in": F.sum(COPY_COUNT_COLUMN),
        "rows_out": count_if(is_valid),
        "duplicates": F.sum(COPY_COUNT_COLUMN) - count("*"),
        "null_cells": F.sum(NULL_CELLS),
        "encoding_fixes": F.sum(ENCODING_FIXES),
    }
    deduped_df = recipe.duplicates.survivors_with(cleaned_df, ISSUE_COUNT_COLUMNS)
    columns = [name for name in cleaned_df.columns if name not in ISSUE_COUNT_COLUMNS]
    return AuditedStep(recipe.dataset.name, deduped_df, columns, metrics, details)


def build_unification_step(site_patients: DataFrame) -> AuditedStep:
    """Deduplicate patients across sites, from one row per site and id to one row per id."""
    metrics = {
        "rows_in": F.sum(COPY_COUNT_COLUMN),
        "rows_out": count("*"),
        "duplicates": F.sum(COPY_COUNT_COLUMN) - count("*"),
        "null_cells": F.sum(null_cells(recipes.PATIENT_COLUMNS)),
        "encoding_fixes": lit(0),
    }
    deduped_df = recipes.PATIENT_DEDUP_RULE.survivors_with(site_patients)
    return AuditedStep(PATIENTS.name, deduped_df, recipes.PATIENT_COLUMNS, metrics)


def build_master_step(master_df: DataFrame) -> AuditedStep:
    """Build the audited step for the patient master, also counting unregistered patients."""
    metrics = {
        "rows_in": count("*"),
        "rows_out": count("*"),
        "duplicates": lit(0),
        "null_cells": F.sum(null_cells(master_df.columns)),
        "encoding_fixes": lit(0),
        "patients_without_demographics": count_if(~col("has_patient_demographics")),
    }
    return AuditedStep(PATIENT_MASTER.name, master_df, master_df.columns, metrics)
