"""Tests for per-column date options and normalization without a recipe. Mojibake is synthetic."""

import datetime as dt

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import make_alpha_patient, medication, write_sources
from wardlake import cli
from wardlake.cleaning.any_table import normalize_text_columns
from wardlake.cleaning.recipes import PATIENT_COLUMNS, DateOptions
from wardlake.plans.refine import refine_delta_patients
from wardlake.sources import catalog
from wardlake.tables import open_tables


def test_free_form_dates_are_recovered_and_count_toward_completeness(spark, tmp_path):
    rows = [
        make_alpha_patient(
            "a",
            date_of_birth="03/05/2024",
            admission_dt="03/05/2024",
            discharge_dt="3.5.24",
        ),
        make_alpha_patient("b", date_of_birth="spring 2023"),
        make_alpha_patient(
            "b",
            date_of_birth="05-Mar-61",
            admission_dt="March 2024",
            discharge_dt="12/25/2024",
        ),
        make_alpha_patient(
            "c",
            admission_dt="5 Mar 2024 13:30 pm",
            discharge_dt="5th March 2024 12:05am",
        ),
    ]
    refined_df = refine_delta_patients(
        spark, write_sources(tmp_path, {catalog.DELTA_PATIENTS: rows})
    )
    assert tuple(refined_df.columns) == PATIENT_COLUMNS
    assert collect_sorted_rows(
        refined_df, "patient_id", "date_of_birth", "admission_date", "discharge_date"
    ) == [
        (
            "a",
            dt.datetime(2024, 3, 5),
            dt.datetime(2024, 5, 3),
            dt.datetime(2024, 5, 3),
        ),
        (
            "b",
            dt.datetime(1961, 3, 5),
            dt.datetime(2024, 3, 1),
            dt.datetime(2024, 12, 25),
        ),
        ("c", dt.datetime(1980, 3, 5), None, dt.datetime(2024, 3, 5, 0, 5)),
    ]


def test_date_options_apply_only_to_specified_columns(spark, lake, tmp_path):
    rows = [
        medication(text, start_date=text, end_date=text)
        for text in ("03/05/2024", "5 Mar 2024")
    ]
    source_dir = write_sources(tmp_path / "sources", {catalog.MEDICATIONS: rows})
    date_options = (
        '{"day_first": ["medications_log.start_date"], "free_form": ["end_date"]}'
    )
    cli.main(
        [
            "refine_medications",
            source_dir,
            "--lake-dir",
            lake.root,
            "--dates",
            date_options,
        ]
    )
    medications_df = open_tables(spark, lake.root).medications()
    assert collect_sorted_rows(
        medications_df, "medication_id", "start_date", "end_date"
    ) == [
        ("03/05/2024", dt.datetime(2024, 5, 3), dt.datetime(2024, 3, 5)),
        ("5 Mar 2024", None, dt.datetime(2024, 3, 5)),
    ]
    with pytest.raises(ValueError, match="dosage"):
        DateOptions(day_first=["dosage"])


def test_normalize_text_columns_preserves_rows_and_other_columns(spark):
    rows = [(1, " RenÃ© ", " x ", "�")] * 2 + [(None, "not \t available", None, None)]
    input_df = spark.createDataFrame(rows, "n int, `a.b` string, c0 string, c string")
    normalized_df = normalize_text_columns(input_df, ["n", "a.b", "c", "absent"])
    assert normalized_df.dtypes == [*input_df.dtypes, ("encoding_fixes", "bigint")]
    expected = [(1, "René", " x ", None, 2)] * 2 + [(None, None, None, None, 0)]
    assert_same_rows(normalized_df.collect(), expected)
