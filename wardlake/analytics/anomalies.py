"""Rule-based anomaly detection. Flagged records are never removed from the refined zone."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from wardlake.analytics.labs import PLAUSIBLE_AGES, with_critical_limits
from wardlake.functions.dates import age_in_years
from wardlake.operators.joins import union_all

TOTAL_FLAGGED_RECORDS = "total_flagged_records"

LAB_EVIDENCE_COLUMNS = (
    "lab_result_id",
    "patient_id",
    "test_name",
    "test_value",
    "test_unit",
    "collection_date",
)


@dataclass(frozen=True)
class AnomalyRule:
    """A SQL ``condition`` that flags a record, and the ``evidence`` columns to report with it."""

    name: str
    description: str
    condition: str
    evidence: tuple[str, ...]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the evidence columns of the rows that violate this rule."""
        return df.filter(self.condition).select(*self.evidence)

    def records(self, anomalies: DataFrame) -> DataFrame:
        """Filter ``find_patient_anomalies`` or ``find_lab_anomalies`` output to this rule."""
        return anomalies.filter(self.name).select(*self.evidence)


AGE_OUT_OF_BOUNDS = AnomalyRule(
    "age_out_of_bounds",
    "The birth date gives an age below {} or above {} years.".format(*PLAUSIBLE_AGES),
    "age_years NOT BETWEEN {} AND {}".format(*PLAUSIBLE_AGES),
    ("patient_id", "date_of_birth", "age_years", "site"),
)
DISCHARGE_BEFORE_ADMISSION = AnomalyRule(
    "discharge_before_admission",
    "The hospital stay ends before it begins.",
    "discharge_date < admission_date",
    ("patient_id", "admission_date", "discharge_date", "site"),
)
NEGATIVE_LAB_VALUE = AnomalyRule(
    "negative_lab_value",
    "The measured value is below zero.",
    "test_value < 0",
    LAB_EVIDENCE_COLUMNS,
)
LAB_OUTSIDE_CRITICAL_BOUNDS = AnomalyRule(
    "lab_outside_critical_bounds",
    "The measured value lies beyond a critical limit of its test.",
    "is_critical",
    LAB_EVIDENCE_COLUMNS,
)
PATIENT_RULES = (AGE_OUT_OF_BOUNDS, DISCHARGE_BEFORE_ADMISSION)
LAB_RULES = (NEGATIVE_LAB_VALUE, LAB_OUTSIDE_CRITICAL_BOUNDS)
ALL_RULES = (*PATIENT_RULES, *LAB_RULES)


def violates_any_rule(rules: Sequence[AnomalyRule]) -> Column:
    """Return a predicate that matches records violating at least one of the rules."""
    return expr(" OR ".join(f"({rule.condition})" for rule in rules))


def with_age(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Add the ``age_years`` column required by ``PATIENT_RULES``."""
    return patients.withColumn("age_years", age_in_years("date_of_birth", as_of))


def find_patient_anomalies(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Return patient records that violate a rule, with one boolean column per rule."""
    return _find_violations(with_age(patients, as_of), PATIENT_RULES)


def find_lab_anomalies(
    lab_results: DataFrame, lab_ranges: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return lab results that violate a rule, with ``extra_columns`` and one flag per rule."""
    return _find_violations(
        with_critical_limits(lab_results, lab_ranges), LAB_RULES, *extra_columns
    )


def counts(patient_anomalies: DataFrame, lab_anomalies: DataFrame) -> DataFrame:
    """Count flagged records per rule and in total. The total counts each record once."""
    rule_counts = (count_if(rule.name).alias(rule.name) for rule in ALL_RULES)
    totals = union_all([patient_anomalies, lab_anomalies]).agg(
        *rule_counts, count("*").alias(TOTAL_FLAGGED_RECORDS)
    )
    return totals.unpivot([], None, "rule", "record_count")


def _find_violations(
    df: DataFrame, rules: Sequence[AnomalyRule], *extra_columns: str
) -> DataFrame:
    evidence_columns = dict.fromkeys(
        column for rule in rules for column in rule.evidence
    )
    flag_exprs = (f"({rule.condition}) IS TRUE AS {rule.name}" for rule in rules)
    return df.filter(violates_any_rule(rules)).selectExpr(
        *evidence_columns, *extra_columns, *flag_exprs
    )
