"""Tests for approximations and models: error bounds, held-out accuracy and data leakage."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.comparison import (
    SqlReferenceResults,
    assert_same_rows,
    reference_sigma_clip,
    collect_sorted_rows,
)
from wardlake.analytics.risk import DIABETES_TESTS
from wardlake.models import diabetes, pathogenicity, segments
from wardlake.reports import diagnoses, genomics, labs, patients, risk
from wardlake.tables import open_tables


@pytest.fixture(scope="module")
def exact(data_root):
    return SqlReferenceResults(data_root / "sf0.01")


def area_under_curve(predictions_pdf, label_col, score_col):
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    is_positive = test_pdf[label_col].astype(bool)
    u_statistic = (
        test_pdf[score_col].rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def test_approx_percentiles_are_within_half_percent_rank_error(spark, exact):
    valid_results = exact.table("results_with_limits").filter(
        "valid_value NOTNULL AND test_name NOTNULL"
    )
    values = dict(
        valid_results.aggregate(
            "test_name, list(valid_value ORDER BY valid_value)"
        ).fetchall()
    )
    estimates = labs.approx_lab_percentiles(spark, exact.folder).collect()
    assert {row[:2] for row in estimates} == {
        (name, len(v)) for name, v in values.items()
    }
    for name, n, *percentiles in estimates:
        for p, estimate in zip((0.1, 0.5, 0.9), percentiles, strict=True):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = min(math.ceil((p + 0.005) * n) + 1, n)
            assert values[name][min_rank - 1] <= estimate <= values[name][max_rank - 1]


def test_approx_patient_counts_are_within_five_percent(spark, exact):
    chapter_by_diagnosis = {
        row[0]: row[-1] for row in exact.table("diagnosis_chapter_mapping").fetchall()
    }
    patients_by_group = {}
    for diagnosis_id, patient_id, _, diagnosis_date, *_ in exact.table(
        "refine_diagnoses"
    ).fetchall():
        for year in (
            ("all", str(diagnosis_date.year) if diagnosis_date else "unknown")
            if patient_id
            else ()
        ):
            patients_by_group.setdefault(
                (chapter_by_diagnosis[diagnosis_id], year), []
            ).append(patient_id)
    estimates = diagnoses.approx_patients_per_chapter(spark, exact.folder).collect()
    assert {row[:3] for row in estimates} == {
        (*key, len(patient_ids)) for key, patient_ids in patients_by_group.items()
    }
    for row in estimates:
        assert row.approx_patient_count == pytest.approx(
            len(set(patients_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_approx_recurrent_variants_are_within_error_bounds(spark, exact):
    variant_calls = exact.table("refine_genomics_variants")
    exact_counts = Counter(
        variant_calls.select("chromosome, position, ref_allele, alt_allele").fetchall()
    )
    error_bound = exact_counts.total() / 1000
    recurrent_variants = genomics.approx_recurrent_variants(
        spark, exact.folder
    ).collect()
    approx_counts = {row[:4]: row.approx_call_count for row in recurrent_variants}
    assert {
        key for key, count in exact_counts.items() if count >= 2 * error_bound
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= error_bound >= abs(exact_counts[key] - approx_counts[key])
        for key in approx_counts
    )


def test_stratified_sample_is_balanced_and_weighted_to_population(spark, exact):
    points = exact.table("variant_quality_points").fetchall()
    sample = genomics.sample_variant_quality_points(spark, exact.folder).collect()
    assert Counter(row.is_pathogenic for row in set(sample)) == {True: 500, False: 500}
    assert {row[:4] for row in sample} <= set(points)
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(points))


def test_clipped_intervals_match_iterative_sigma_clipping(spark, exact):
    lab_results = exact.table("refine_lab_results").filter(
        "test_value NOTNULL AND test_name NOTNULL"
    )
    expected = []
    for name, values in lab_results.aggregate("test_name, list(test_value)").fetchall():
        *counts, mean, stddev = reference_sigma_clip(values)
        expected.append(
            (name, *counts, mean, stddev, mean - 3 * stddev, mean + 3 * stddev)
        )
    assert_same_rows(
        labs.clipped_lab_intervals(spark, exact.folder).collect(), expected
    )


def test_diabetes_model_meets_held_out_auc_threshold(spark, data_root):
    predictions_pdf = risk.predict_diabetes_risk(spark, data_root / "sf0.1").toPandas()
    assert predictions_pdf.risk_score.between(0, 1).all()
    assert area_under_curve(predictions_pdf, "is_high_risk", "risk_score") > 0.85


def test_held_out_diabetes_labs_do_not_leak_into_scores(spark, exact):
    tables = open_tables(spark, exact.folder)

    def predict(lab_results_df):
        clinical_dfs = (lab_results_df, tables.diagnoses(), tables.medications())
        return diabetes.predict_risk(
            tables.patients(), *clinical_dfs, tables.lab_ranges()
        ).collect()

    baseline = predict(tables.lab_results())
    high_risk_ids = {row[0] for row in exact.table("high_risk_diabetes").fetchall()}
    patient_ids = [row[0] for row in exact.table("patient_ages").fetchall()]
    assert_same_rows(
        [row[::2] for row in baseline],
        [(patient_id, patient_id in high_risk_ids) for patient_id in patient_ids],
    )

    is_held_out = col("patient_id").isin(
        [row.patient_id for row in baseline if row.split == "test"]
    )
    defines_label = is_held_out & col("test_name").isin(*DIABETES_TESTS)
    perturbed_value = when(defines_label, 1e4).otherwise(col("test_value"))
    perturbed = predict(tables.lab_results().withColumn("test_value", perturbed_value))
    assert sum(row.is_high_risk for row in perturbed) > sum(
        row.is_high_risk for row in baseline
    )
    assert_same_rows([row[::3] for row in perturbed], [row[::3] for row in baseline])


def test_pathogenicity_model_meets_held_out_auc_threshold_without_label_leakage(
    spark, exact
):
    predictions_df = genomics.predict_variant_pathogenicity(spark, exact.folder)
    predictions_pdf = predictions_df.toPandas()
    assert len(predictions_pdf) == len(exact.table("refine_genomics_variants"))
    assert predictions_pdf.pathogenic_score.between(0, 1).all()
    assert (
        area_under_curve(predictions_pdf, "known_pathogenic", "pathogenic_score") > 0.8
    )

    perturbed_label = expr(
        "IF(year(sample_date) >= 2025, 'Benign', clinical_significance)"
    )
    variants_df = open_tables(spark, exact.folder).variants()
    perturbed_df = pathogenicity.predict_pathogenicity(
        variants_df.withColumn("clinical_significance", perturbed_label)
    )
    columns = ("variant_id", "pathogenic_score")
    assert_same_rows(
        collect_sorted_rows(perturbed_df, *columns),
        collect_sorted_rows(predictions_df, *columns),
    )


def test_single_class_training_predicts_class_prior(spark, odd_sources):
    scores_df = genomics.predict_variant_pathogenicity(spark, odd_sources).select(
        "pathogenic_score"
    )
    assert set(scores_df.collect()) == {(1.0,)}


def test_segmentation_converges_to_compact_clusters(spark, exact):
    master_pdf = exact.table("patient_master").df().set_index("patient_id")
    segments_pdf = (
        patients.patient_segments(spark, exact.folder)
        .toPandas()
        .set_index("patient_id")
    )
    assert sorted(segments_pdf.index) == sorted(master_pdf.index)
    counts_pdf = master_pdf.loc[segments_pdf.index, list(segments.CARE_COUNT_COLUMNS)]
    features = np.log1p(counts_pdf.fillna(0).to_numpy(float))
    assert set(segments_pdf.segment) == set(range(5))

    centroids = np.array(
        [
            features[segments_pdf.segment == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(
        segments_pdf.center_distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment],
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert (segments_pdf.center_distance**2).sum() < 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_points", [3, 6])
def test_segment_count_is_min_of_distinct_points_and_k(spark, distinct_points):
    count_expr = f"IF(id < {distinct_points}, bigint(pow(id, id)) + id, 1)"
    master_df = spark.range(500).selectExpr(
        "string(id) AS patient_id",
        *(f"{count_expr} AS {name}" for name in segments.CARE_COUNT_COLUMNS),
    )
    segment_ids = {
        row.segment for row in segments.segment_patients(master_df).collect()
    }
    assert segment_ids == set(range(min(distinct_points, 5)))
