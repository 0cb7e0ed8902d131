"""Predict diabetes risk cohort membership, excluding the tests that define it from the features."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, expr, lit

from wardlake.analytics.chapters import code_prefix
from wardlake.analytics.labs import with_critical_limits
from wardlake.analytics.risk import DIABETES_TESTS, meets_diabetes_criteria
from wardlake.models.classifier import TRAIN, score_rows
from wardlake.operators.grouping import aggregate_per_id
from wardlake.operators.joins import union_all

# Patients admitted on or after this date are held out for out-of-time validation.
TEST_ADMISSIONS_FROM = dt.date(2024, 7, 1)

# Thresholds on normalized lab values, where 0 is the low end of the normal range and 1 the high end.
_LEVELS_BELOW = (0.0, 0.25)
_LEVELS_ABOVE = (0.5, 0.75, 1.0, 1.5)
_L2_PENALTY = 10.0


def predict_risk(
    patients: DataFrame,
    lab_results: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    lab_ranges: DataFrame,
    test_start_date: dt.date = TEST_ADMISSIONS_FROM,
) -> DataFrame:
    """Return each patient's ``split``, true label ``is_high_risk`` and predicted ``risk_score``.

    Features are sex, decade of birth, diagnosis code prefixes, medications, and the patient's mean
    result for each non-diabetes lab test relative to its normal range.
    """
    code_feature = concat(lit("code "), code_prefix(col("icd10_code")))
    feature_rows = union_all(
        [
            _extract_lab_labels_and_features(lab_results, lab_ranges),
            diagnoses.select("patient_id", code_feature.alias("feature")),
            medications.selectExpr(
                "patient_id", "'drug ' || lower(medication_name) AS feature"
            ),
        ]
    )
    histories = aggregate_per_id(
        feature_rows,
        "patient_id",
        expr("collect_set(feature) AS history"),
        expr("bool_or(triggers) AS triggers"),
    )
    examples = patients.join(histories, "patient_id", "left").selectExpr(
        "patient_id",
        f"IF(date(admission_date) >= DATE '{test_start_date}', 'test', '{TRAIN}') AS split",
        "triggers IS TRUE AS is_high_risk",
        "array_compact(array('sex ' || sex, 'decade ' || year(date_of_birth) DIV 10))"
        " || coalesce(history, array()) AS features",
    )
    return score_rows(examples, "is_high_risk", "risk_score", _L2_PENALTY)


def _extract_lab_labels_and_features(
    lab_results: DataFrame, lab_ranges: DataFrame
) -> DataFrame:
    """Extract the label (``triggers``) and features in one scan; no test contributes to both."""
    threshold_sql = ", ".join(
        f"IF(level {op} {threshold}, test_name || ' {op} {threshold}', NULL)"
        for op, thresholds in (("<", _LEVELS_BELOW), (">", _LEVELS_ABOVE))
        for threshold in thresholds
    )
    features_sql = f"IF(test_name IN {DIABETES_TESTS}, NULL, array_compact(array({threshold_sql})))"
    return (
        with_critical_limits(lab_results, lab_ranges)
        .groupBy("patient_id", "test_name")
        .agg(
            expr(
                "avg(try_divide(test_value - normal_low, normal_high - normal_low)) AS level"
            ),
            bool_or(meets_diabetes_criteria()).alias("triggers"),
        )
        .selectExpr(
            "patient_id", "triggers", f"explode_outer({features_sql}) AS feature"
        )
    )
