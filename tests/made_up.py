"""Synthetic source data for tests.

All patients, contact details and clinical findings are fictional, as are the deliberately
corrupted strings and files.
"""

import datetime as dt
import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.sources import catalog

EARLY_RECEIVED_AT = dt.datetime(2024, 6, 1)
LATE_RECEIVED_AT = dt.datetime(2025, 8, 1)

ALL_DATASETS = (
    *catalog.SOURCE_DATASETS,
    *catalog.REFERENCE_DATASETS,
    catalog.DELTA_PATIENTS,
    catalog.DELIVERED_FILES,
)


def make_alpha_patient(patient_id, **overrides):
    return {
        "patient_id": patient_id,
        "first_name": "Ana",
        "last_name": "Vell",
        "date_of_birth": "03/05/1980",
        "sex": "F",
        "admission_dt": "2024-03-01",
        "discharge_dt": "2024-03-09",
        "site": "North",
        **overrides,
    }


def make_beta_patient(patient_id, **overrides):
    encounter = {
        "admissiondate": "01-03-2024",
        "dischargedate": "09-03-2024",
        "facility": "South",
    }
    return {
        "patientid": patient_id,
        "name": {"given": "Ana", "family": "Vell"},
        "birthdate": "03-05-1980",
        "gender": "FEMALE",
        "encounter": encounter,
        **overrides,
    }


def make_lab_result(result_id, value="90", **overrides):
    return {
        "lab_result_id": result_id,
        "patient_ref": "p1",
        "test_name": "glucose_fasting",
        "test_value": value,
        "test_unit": "mg/dL",
        "collection_date": "2024-03-05",
        **overrides,
    }


def make_diagnosis(diagnosis_id, code="A10.1", **overrides):
    return {
        "diagnosis_id": diagnosis_id,
        "patient_id": "p1",
        "icd10_code": code,
        **overrides,
    }


def medication(medication_id, **overrides):
    defaults = {"medication_name": "Velorix", "status": "ACTIVE"}
    return {"medication_id": medication_id, "patient_id": "p1", **defaults, **overrides}


def make_variant(variant_id, **overrides):
    return {
        "variant_id": variant_id,
        "patient_ref": "p1",
        "gene": "GENE1",
        "chromosome": "chr7",
        "position": 100,
        "ref_allele": "A",
        "alt_allele": "T",
        "variant_type": "SNV",
        "allele_frequency": 0.5,
        "read_depth": 30.0,
        "clinical_significance": "Pathogenic",
        "sample_date": dt.datetime(2018, 11, 4, 0, 30),
        **overrides,
    }


def make_note(note_id, parent_id=None, **overrides):
    addendum_flag = "N" if parent_id is None else "yes"
    return {
        "note_id": note_id,
        "parent_note_id": parent_id,
        "is_addendum": addendum_flag,
        **overrides,
    }


def make_lab_range(test_name, low, high, **overrides):
    return {
        "test_name": test_name,
        "critical_low": low,
        "critical_high": high,
        **overrides,
    }


def delivered(file_path, content):
    return {"file_path": file_path, "content": content}


DIAGNOSES_HEADER = ",".join(catalog.DIAGNOSES.schema.names)

EDGE_CASE_FILES = [
    delivered("d1/diagnoses_icd10.csv", "superseded\n"),
    delivered(
        "d1/diagnoses_icd10.csv",
        f"\ufeff\r\nextra,{DIAGNOSES_HEADER}\r\n\r\n"
        'x,D1, p1 ,A10,#N/A,"<NA>","",N/A,"a, ""b""\r\n\r\nc"\r\n'
        "x,D2,1,2,3,4,5,6,7,too many\r\n"
        "x,D3\r\n"
        '""\r\n'
        " \r\n"
        "x,D4,,,,,,,back\\slash 😀",
    ),
    delivered("d1/diagnoses_icd10.CSV", DIAGNOSES_HEADER),
    delivered("d2/diagnoses_icd10.csv", "diagnosis_id,notes\nD9,lacks columns\n"),
    delivered("d3/diagnoses_icd10.csv", "\ufeff\n\n"),
    delivered("d1/old/diagnoses_icd10.csv", f"{DIAGNOSES_HEADER}\nD8\n"),
    delivered(
        "d1/site_beta_patients.JSON",
        json.dumps(
            [
                {
                    "name": "text",
                    "patientID": "007",
                    "contact": {"phone": " 1 ", "fax": "2"},
                },
                {
                    "name": ["x", {"given": "y"}],
                    "gender": "é",
                    "encounter": 5,
                    "bloodType": "",
                },
                {"patientid": "wrong case", "name": {"Given": "x", "family": "Vell"}},
                {
                    "name": '{"given": "looks like an object"}',
                    "contact": "",
                    "gender": "x",
                },
                None,
                "text",
                '{"patientID": "looks like a record"}',
                [{"patientID": "nested"}],
            ]
        ),
    ),
    delivered("d2/site_beta_patients.json", '[{"patientID": "1"}] trailing'),
    delivered(
        "d3/site_beta_patients.json", '{"patientID": "1", "name": {"given": "x"}}'
    ),
    delivered("d4/site_beta_patients.json", "[{'patientID': '1'}]"),
    delivered("d5/site_beta_patients.json", '[{"patientID": "1"}, {"patientID": "2'),
    delivered("d6/site_beta_patients.json", " [ ]\n"),
    delivered("d7/site_beta_patients.json", '[{"patientID": "1"}]}'),
    delivered("d8/site_beta_patients.json", '[{"patientID": "1"}], "more": []'),
    delivered("d1/medications_log.json", "null"),
    delivered("d2/medications_log.json", '"text"'),
    delivered("d3/medications_log.json", "{}"),
    delivered(
        "d1/reference/lab_test_ranges.json",
        '{"tsh": {"unit": "old"}, " a.b ": {"normal_low": 1, "critical_high": 2.5e0},'
        ' "TSH": {"unit": "new", "normal_low": null}, "straße": {}}',
    ),
    delivered("d2/reference/lab_test_ranges.json", '[{"unit": "x"}]'),
    delivered("d3/reference/lab_test_ranges.json", '{"tsh": {"unit": "x"}, "cut": {'),
    delivered(
        "d1/reference/gene_reference.json",
        '{"G": {"full_name": "old"}, "g": {"associated_cancers": null},'
        ' "G": {"associated_cancers": ["b", "a", "b"]}}',
    ),
    delivered("d1/genomics_variants.parquet", "PAR1"),
    delivered("d1/manifest.json", "{}"),
    delivered("d1/.csv", "no stem"),
    delivered("top.level.csv", "a,a,b\n1\n"),
    delivered("d1/restored.csv", "a"),
    delivered("d1/restored.csv", "b"),
    delivered("d1/restored.csv", "a"),
]

EDGE_CASE_ROWS = {
    catalog.ALPHA_PATIENTS: [
        make_alpha_patient("p1", first_name="N/A"),
        make_alpha_patient(
            " p1\t",
            first_name="RenÃ©e",
            sex="f",
            contact_phone="1",
            received_at=LATE_RECEIVED_AT,
        ),
        make_alpha_patient(
            "P1", contact_phone="1", contact_email="ANA@example.invalid"
        ),
        make_alpha_patient(
            "tie", contact_email="ana@example.invalid", blood_group="O+"
        ),
        make_alpha_patient("fuller at beta", site=None, contact_phone="2"),
        make_alpha_patient("newborn", date_of_birth="2026-04-01", site="none"),
        make_alpha_patient("unborn", date_of_birth="2026-04-01T00:01", site="Unknown"),
        make_alpha_patient("exactly 120", date_of_birth="1906-04-01"),
        make_alpha_patient(
            "over 120", date_of_birth="March 31, 1906", discharge_dt="20240229"
        ),
        make_alpha_patient(
            "same day", admission_dt="2024-03-09 10:00", last_name="MÃ¼ller \ufffd"
        ),
        make_alpha_patient(None),
        make_alpha_patient("null", first_name="\ufffd \ufffd"),
    ],
    catalog.BETA_PATIENTS: [
        make_beta_patient("tie", gender="Male", bloodtype="A-", contact={"phone": "3"}),
        make_beta_patient("fuller at beta", gender="F", received_at=LATE_RECEIVED_AT),
        make_beta_patient("００７", name=None, encounter=None, birthdate="13-01-1980"),
        make_beta_patient(None),
    ],
    catalog.LAB_RESULTS: [
        make_lab_result(
            "moves", None, collection_date="1999-12-31", patient_ref="provisional"
        ),
        make_lab_result(
            "moves", "500", collection_date="2025-01-01", received_at=LATE_RECEIVED_AT
        ),
        make_lab_result("on limit", "400"),
        make_lab_result("both rules", "-1"),
        make_lab_result("negative zero", "-0.0", test_name="no range"),
        make_lab_result("overflow", "1e999"),
        make_lab_result("junk", "5d", site_name="\ufffd \ufffd"),
        make_lab_result(
            "other unit",
            "4e3",
            test_unit="MG/L",
            collection_date="2024-03-09T23:59:59.9999999Z",
        ),
        make_lab_result(
            "no patient", "401", patient_ref=None, collection_date="12/31/9999"
        ),
        make_lab_result("all invalid", "9", test_name="Narrow"),
        make_lab_result("no test", "-2", test_name=" "),
        make_lab_result("week", ".5", collection_date="2024-05-25"),
        make_lab_result(None, "-5"),
    ],
    catalog.DIAGNOSES: [
        make_diagnosis(
            "d1", " a-1.0x", is_primary="ＹＥＳ", notes="long,  note\n" * 3000
        ),
        make_diagnosis("d2", "B05", is_primary="1.0", diagnosis_date="02/30/2024"),
        make_diagnosis("d3", "C4A"),
        make_diagnosis("d4", "Q10", patient_id=None),
        make_diagnosis("d5", None),
        make_diagnosis(None, "B99", is_primary="true"),
    ],
    catalog.MEDICATIONS: [
        medication("m1", start_date="2024/03/05", end_date="2024-03/05"),
        medication("m2", medication_name="VELORIX"),
        medication("m3", medication_name=None, status=None),
        medication(None),
    ],
    catalog.VARIANTS: [
        make_variant("v1", allele_frequency=0.05),
        make_variant("v2", allele_frequency=0.95, gene="GENE2", read_depth=1e300),
        make_variant("withdrawn", patient_ref="carrier", row_seq=9),
        make_variant(
            "withdrawn",
            patient_ref="carrier",
            read_depth=29.0,
            row_seq=8,
            received_at=LATE_RECEIVED_AT,
        ),
        make_variant(
            "v3", allele_frequency=math.nan, read_depth=math.inf, chromosome="chrMT"
        ),
        make_variant("v4", gene=None, chromosome=None, position=None, sample_date=None),
        make_variant("v5", clinical_significance="Non-pathogenic"),
        make_variant("v6", clinical_significance=None),
        make_variant("v7", gene="GENE2", patient_ref="no cancers"),
        make_variant(None),
    ],
    catalog.NOTES: [
        make_note("n0"),
        *(make_note(f"n{depth + 1}", f"n{depth}") for depth in range(20)),
        make_note("self", "self"),
        make_note("loop a", "loop b"),
        make_note("loop b", "loop a"),
        make_note("into loop", "loop a"),
        make_note("dangling", "lost"),
        make_note("after dangling", "dangling"),
        make_note("not an addendum", "n0", is_addendum="maybe"),
        make_note(None, "n0"),
    ],
    catalog.LAB_RANGES: [
        make_lab_range("Glucose_Fasting", 0.0, 1.0),
        make_lab_range("GLUCOSE_fasting", 40.0, 400.0, unit="mg/dl", normal_low=70.0),
        make_lab_range("narrow", 1.0, 2.0),
    ],
    catalog.GENES: [
        {"gene": "GENE1", "associated_cancers": ["é", "Z", None, "Z"]},
        {"gene": "GENE2", "associated_cancers": None},
    ],
    catalog.CHAPTERS: [
        {"code_range": "a00 - B99.9", "chapter_name": "Wide"},
        {"code_range": "B00-B09", "chapter_name": "Later"},
        {"code_range": "Q00-Q9A", "chapter_name": "Unreadable end"},
        {"code_range": "A00-A50-A99", "chapter_name": "Two hyphens"},
        {"code_range": "A10", "chapter_name": "No hyphen"},
        {"code_range": "B99-A00", "chapter_name": "Reversed"},
    ],
    catalog.DELIVERED_FILES: EDGE_CASE_FILES,
}


def make_arrow_table(dataset, rows):
    """Build a dataset's Arrow table, defaulting to ``EARLY_RECEIVED_AT`` and increasing ``row_seq``."""
    sequenced_rows = [
        {"row_seq": 100 + n, "received_at": EARLY_RECEIVED_AT, **row}
        for n, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(sequenced_rows, to_arrow_schema(dataset.table_schema))
    if dataset in catalog.REFERENCE_DATASETS:
        table = table.drop_columns("received_at")
    return table.drop_columns("row_seq") if dataset == catalog.GENES else table


def make_raw_df(spark, dataset, rows):
    """Build a raw DataFrame from ``rows`` as input for cleaning."""
    return spark.createDataFrame(make_arrow_table(dataset, rows), dataset.table_schema)


def write_sources(output_dir, rows_by_dataset, base_dir=None):
    """Write one Parquet file per dataset, including datasets with no rows."""
    output_dir.mkdir(exist_ok=True)
    for dataset in ALL_DATASETS:
        table = make_arrow_table(dataset, rows_by_dataset.get(dataset, []))
        if base_dir is not None:
            base_table = pq.read_table(base_dir / f"{dataset.name}.parquet")
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{dataset.name}.parquet")
    return str(output_dir)
