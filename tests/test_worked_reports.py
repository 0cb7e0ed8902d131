"""Test reports against a small synthetic dataset with hand-calculated expected values.

Each case includes a boundary value and a null.
"""

import datetime as dt
import hashlib

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    DIAGNOSES_HEADER,
    EARLY_RECEIVED_AT,
    LATE_RECEIVED_AT,
    make_alpha_patient,
    make_beta_patient,
    delivered,
    make_diagnosis,
    make_lab_result,
    make_lab_range,
    medication,
    make_variant,
    write_sources,
)
from wardlake.reports import data_quality, deliveries, diagnoses, labs, risk
from wardlake.sources import catalog

GLUCOSE = "GLUCOSE_FASTING"
MARCH_1 = dt.datetime(2024, 3, 1)
MARCH_9 = dt.datetime(2024, 3, 9)

SOURCE_ROWS = {
    catalog.ALPHA_PATIENTS: [
        make_alpha_patient("p1", contact_phone="1"),
        make_alpha_patient("p2", site=None, discharge_dt="2024-03-01"),
        make_alpha_patient("p3", discharge_dt="2024-02-29"),
        make_alpha_patient("p4", first_name=None, admission_dt=None, blood_group="A+"),
        make_alpha_patient(None),
    ],
    catalog.BETA_PATIENTS: [
        make_beta_patient(
            "p1", name={"given": "ANA", "family": "Vell"}, bloodtype="B+"
        ),
        make_beta_patient(
            "p4", encounter={"dischargedate": "09-03-2024", "facility": "South"}
        ),
        make_beta_patient(None),
    ],
    catalog.LAB_RANGES: [
        make_lab_range(
            "glucose_fasting",
            40.0,
            400.0,
            unit="mg/dL",
            normal_low=None,
            normal_high=100.0,
        )
    ],
    catalog.LAB_RESULTS: [
        make_lab_result("a", "40", collection_date="2023-12-31"),
        make_lab_result("b", "100", collection_date="2024-03-01", test_unit="MG/DL"),
        make_lab_result("c", "400", collection_date="2024-03-10", test_unit=None),
        make_lab_result(
            "d", "401", collection_date="2024-03-09T23:59", test_unit="mmol/L"
        ),
        make_lab_result("e", None),
        make_lab_result("f", "39", collection_date=None, patient_ref=None),
        make_lab_result("g", "500", collection_date=None, patient_ref="p2"),
        make_lab_result("h", "1", collection_date="2022-01-01", test_name="other"),
    ],
    catalog.GENES: [
        {"gene": "GENE1", "associated_cancers": ["x", "x", None, "y"]},
        {"gene": "GENE2", "associated_cancers": ["x"]},
        {"gene": "GENE3", "associated_cancers": None},
    ],
    catalog.VARIANTS: [
        make_variant("v1", allele_frequency=0.05),
        make_variant(None, gene="GENE2", read_depth=100.0),
        make_variant("v3", gene="GENE3", patient_ref="p3", allele_frequency=0.9),
        make_variant("v4", patient_ref="p2", read_depth=29.0),
        make_variant("v5", read_depth=None),
        make_variant(
            "v6", clinical_significance=None, read_depth=10.0, allele_frequency=0.98
        ),
    ],
    catalog.MEDICATIONS: [
        medication("m1"),
        medication("m2", medication_name="VELORIX"),
        medication("m3", medication_name=None),
        medication("m4", patient_id="p2", status=None),
        medication("m5", patient_id="p3"),
    ],
    catalog.CHAPTERS: [
        {"code_range": "A00-A99", "chapter_name": "One"},
        {"code_range": "B00-B49", "chapter_name": "Two"},
    ],
    catalog.DIAGNOSES: [
        make_diagnosis("d1", "A00"),
        make_diagnosis("d2", "A99"),
        make_diagnosis("d3", "B49"),
        make_diagnosis("d4", "A10", patient_id="p2"),
        make_diagnosis("d5", "B50", patient_id="p2"),
        make_diagnosis("d6", "B00", patient_id="p3"),
        make_diagnosis("d7", None, patient_id="p4"),
        make_diagnosis("d8", "B00", patient_id=None),
    ],
    catalog.DELIVERED_FILES: [
        delivered("d1/diagnoses_icd10.csv", DIAGNOSES_HEADER),
        delivered("d1/diagnoses_icd10.csv", DIAGNOSES_HEADER + "\n")
        | {"received_at": LATE_RECEIVED_AT},
        delivered("d1/clinical_notes_metadata.csv", "note_id,Note_date,is_addendum"),
        *(
            delivered("d1/medications_log.json", content)
            for content in ("[", "[]", "[")
        ),
    ],
}


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Expected counts by minimum read depth, for the frequency bands starting at 0.02, 0.05 and 0.1.
EXPECTED_SWEEP_COUNTS = {
    10: [(5, 4, 3), (4, 4, 3), (3, 3, 3)],
    20: [(4, 4, 3), (4, 4, 3), (3, 3, 3)],
    30: [(3, 3, 2), (3, 3, 2), (2, 2, 2)],
    50: [(1, 1, 1)] * 3,
    100: [(1, 1, 1)] * 3,
}
FREQUENCY_BANDS = [(0.02, 0.98), (0.05, 0.95), (0.1, 0.9)]
CHECKSUMS = _sha256(DIAGNOSES_HEADER), _sha256(DIAGNOSES_HEADER + "\n")
NOTES = "clinical_notes_metadata"

EXPECTED = {
    labs.lab_yearly_trends: [
        (GLUCOSE, "2023", 1, 1, 1, 40.0, 40.0, None),
        (GLUCOSE, "2024", 3, 2, 1, 250.0, 250.0, 40.0),
        (GLUCOSE, "unknown", 2, 0, 1, None, None, None),
        ("OTHER", "2022", 1, 1, 1, 1.0, 1.0, None),
    ],
    labs.lab_range_bands: [
        (GLUCOSE, "critical_low", 1, 0),
        (GLUCOSE, "normal", 2, 0),
        (GLUCOSE, "high", 1, 0),
        (GLUCOSE, "critical_high", 2, 1),
        ("OTHER", "no_range", 1, 0),
    ],
    labs.critical_labs_during_stay: [
        ("p1", MARCH_1, MARCH_9, 3, 1, MARCH_9.replace(hour=23, minute=59)),
        ("p2", MARCH_1, MARCH_1, 0, 0, None),
    ],
    risk.site_risk_scorecard: [
        ("North", 2, 1, 2, 1, 1, 1),
        ("South", 1, 0, 0, 0, 0, 0),
        ("Unknown", 1, 1, 0, 0, 0, 1),
    ],
    risk.cancer_risk_burden: [("x", 1, 1, ["GENE1", "GENE2"]), ("y", 1, 1, ["GENE1"])],
    risk.cohort_active_medications: [
        ("diabetes", "velorix", 2, 1, 0.5),
        ("oncology", "velorix", 3, 2, 1.0),
    ],
    diagnoses.chapter_comorbidity_pairs: [("One", "Two", 1, 2, 2, 0.75)],
    data_quality.reliable_call_threshold_sweep: [
        (depth, *band, *counts)
        for depth, counts_by_band in EXPECTED_SWEEP_COUNTS.items()
        for band, counts in zip(FREQUENCY_BANDS, counts_by_band, strict=True)
    ],
    data_quality.cross_site_conflicts: [
        ("p1", "site_alpha_patients", ["first_name"], ["blood_group"]),
        ("p4", "site_beta_patients", [], ["blood_group"]),
    ],
    deliveries.validate_source_schemas: [
        ("d1/diagnoses_icd10.csv", "diagnoses_icd10", "ok", [], []),
        (f"d1/{NOTES}.csv", NOTES, "missing_columns", ["note_date"], ["Note_date"]),
        ("d1/medications_log.json", "medications_log", "unreadable", None, None),
    ],
    deliveries.raw_zone_drift: [
        ("d1/diagnoses_icd10.csv", 2, *CHECKSUMS, EARLY_RECEIVED_AT, LATE_RECEIVED_AT)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), SOURCE_ROWS)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, folder, report):
    assert_same_rows(report(spark, folder).collect(), EXPECTED[report])
