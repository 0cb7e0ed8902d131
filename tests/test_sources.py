"""Tests for reading CSV, JSON and Parquet sources. All records and malformed files are synthetic."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import collect_sorted_rows
from tests.made_up import DIAGNOSES_HEADER, make_arrow_table, make_lab_result
from wardlake.cleaning import recipes
from wardlake.plans import ingest
from wardlake.reports.deliveries import source_load_totals
from wardlake.sources import catalog
from wardlake.sources.folder import SourceFolder
from wardlake.sources.formats import SourceError, read_dataset
from wardlake.tables import SourceTables


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "drop é 1+1"
    (path / "reference").mkdir(parents=True)
    return path


@pytest.fixture
def sources(spark, folder):
    return SourceFolder(spark, folder)


def test_csv_is_read_by_header_and_preserves_raw_values(sources, folder):
    header = ",".join(reversed(catalog.DIAGNOSES.schema.names))
    record = '"a, ""b""\nc\\", x ,#N/A,Y,3/5/2024,A10,007,D1, Ward  5'
    (folder / "diagnoses_icd10.CSV").write_text(f"\ufeff{header},Ward.Name\n{record}\n")

    raw_row = sources.delivered(catalog.DIAGNOSES).first()
    assert raw_row[:3] == ('a, "b"\nc\\', " x ", "#N/A")
    refined_row = SourceTables(sources).diagnoses().first()
    assert (refined_row.patient_id, refined_row.severity) == ("007", "unknown")
    assert refined_row["Ward.Name"] == "Ward 5"


@pytest.mark.parametrize("surplus", [",,,,,,x,y", ",,,,,,,y"])
def test_short_csv_records_are_padded_and_long_records_are_rejected(
    spark, folder, surplus
):
    def write_and_read_csv(file_name, record):
        (folder / file_name).write_text(f"{DIAGNOSES_HEADER}\n{record}\n")
        return read_dataset(spark, str(folder / file_name), catalog.DIAGNOSES)

    assert collect_sorted_rows(write_and_read_csv("short.csv", 'D1,"a,,,,,,,,b"')) == [
        ("D1", "a,,,,,,,,b", *[None] * 6)
    ]
    with pytest.raises(Exception, match="more fields than its header"):
        write_and_read_csv("long.csv", f"D1,p1{surplus}").count()


def test_missing_lineage_columns_are_derived_from_file_order_and_mtime(sources, folder):
    dataset_dir = folder / "clinical_notes_metadata.csv"
    dataset_dir.mkdir()
    for name, ids in (("a b", range(2)), ("b", range(2, 500)), ("c", range(500, 520))):
        lines = "".join(f"{note_id},,\n" for note_id in ids)
        (dataset_dir / f"{name}.csv").write_text(
            f"note_id,note_date,is_addendum\n{lines}"
        )
        os.utime(dataset_dir / f"{name}.csv", (86_400, 86_400))

    notes = sources.read(catalog.NOTES).orderBy("row_seq").collect()
    assert [int(note.note_id) for note in notes] == list(range(520))
    assert len({note.row_seq for note in notes}) == 520
    assert {(note.received_at, note.author) for note in notes} == {
        (dt.datetime(1970, 1, 2), None)
    }


def test_nested_json_preserves_leading_zeros_and_tolerates_type_mismatches(
    sources, folder
):
    record = {
        "patientID": "001",
        "name": {"given": "Ana", "family": "Vell"},
        "birthDate": "03-05-1980",
        "gender": "Female",
        "bloodType": None,
        "encounter": {"admissionDate": "03-05-2024"},
        "contact": None,
    }
    records = [record, {**record, "patientID": 2, "name": "Ana Vell"}]
    (folder / "site_beta_patients.json").write_text(json.dumps(records, indent=2))

    patients_df = SourceTables(sources).survivors(recipes.BETA_PATIENTS)
    expected_dates = (dt.datetime(1980, 3, 5), dt.datetime(2024, 5, 3))
    assert collect_sorted_rows(
        patients_df, "patient_id", "first_name", "date_of_birth", "admission_date"
    ) == [
        ("001", "Ana", *expected_dates),
        ("2", None, *expected_dates),
    ]


def test_typed_parquet_columns_are_cleaned_like_string_columns(sources, folder):
    columns = make_arrow_table(
        catalog.LAB_RESULTS, [make_lab_result("a"), make_lab_result("b")]
    ).to_pydict() | {
        "lab_result_id": [1, 2],
        "test_value": [1.5e-7, float("nan")],
        "collection_date": [dt.datetime(2024, 3, 5, 10), None],
        "dilution": [float("nan"), 2.0],
    }
    table = pa.table(columns).drop_columns(["row_seq", "received_at"])
    pq.write_table(table, folder / "site_gamma_lab_results.parquet")

    results_df = SourceTables(sources).lab_results()
    assert collect_sorted_rows(
        results_df, "lab_result_id", "test_value", "collection_date", "dilution"
    ) == [
        ("1", 1.5e-7, dt.datetime(2024, 3, 5), None),
        ("2", None, None, 2.0),
    ]


def test_variant_calls_are_parsed_from_csv(sources, folder):
    header = ",".join(catalog.VARIANTS.schema.names)
    record = "v,p,G,chr1,120.0,A,T,SNV, ０.５,31,,3/5/2024"
    (folder / "genomics_variants.csv").write_text(f"{header}\n{record}\n")
    variants_df = SourceTables(sources).variants()
    assert collect_sorted_rows(
        variants_df, "position", "allele_frequency", "sample_date"
    ) == [(120, 0.5, dt.datetime(2024, 3, 5))]


def test_lookup_tables_are_read_from_keyed_json_and_csv(sources, folder):
    reference_dir = folder / "reference"
    (reference_dir / "lab_test_ranges.json").write_text(
        '{"tsh": {"critical_low": 0, "critical_high": 2.5}, "a": {"unit": "%"}}'
    )
    (reference_dir / "gene_reference.json").write_text(
        '{"G": {"associated_cancers": ["x"]}}'
    )
    (reference_dir / "icd10_chapters.csv").write_text(
        'code_range,chapter_name\nA00-B99,"One, two"\n'
    )

    assert collect_sorted_rows(
        sources.read(catalog.LAB_RANGES), "test_name", "critical_high", "row_seq"
    ) == [
        ("a", None, 2),
        ("tsh", 2.5, 1),
    ]
    assert collect_sorted_rows(
        sources.read(catalog.GENES), "gene", "associated_cancers"
    ) == [("G", ["x"])]
    assert collect_sorted_rows(sources.read(catalog.CHAPTERS)) == [
        ("A00-B99", "One, two", 0)
    ]


def test_last_supported_file_with_matching_stem_takes_precedence(sources, folder):
    for suffix in ("csv", "json", "txt"):
        (folder / f"medications_log.{suffix}").write_text("[]")
    assert sources.locate(catalog.MEDICATIONS).endswith(".json")
    assert SourceTables(sources).medications().count() == 0


def test_invalid_or_missing_sources_are_rejected(spark, sources, folder):
    (folder / "diagnoses_icd10.csv").write_text(
        DIAGNOSES_HEADER.replace("icd10_code", "code")
    )
    (folder / "medications_log.json").write_text('[{"medication_id": "1"}, {"medi')
    missing_column_table = make_arrow_table(catalog.LAB_RESULTS, []).drop_columns(
        "test_value"
    )
    pq.write_table(missing_column_table, folder / "site_gamma_lab_results.parquet")

    with pytest.raises(SourceError, match="icd10_code"):
        sources.read(catalog.DIAGNOSES)
    with pytest.raises(SourceError, match="test_value"):
        sources.read(catalog.LAB_RESULTS)
    with pytest.raises(SourceError, match="genomics_variants"):
        sources.read(catalog.VARIANTS)
    with pytest.raises(SourceError, match="suffix"):
        read_dataset(spark, str(folder / "diagnoses_icd10.xlsx"), catalog.DIAGNOSES)
    with pytest.raises(Exception, match="(?i)malformed"):
        sources.read(catalog.MEDICATIONS).collect()


def make_prescriptions(*ids, without=None):
    column_names = [
        name for name in catalog.MEDICATIONS.schema.names if name != without
    ]
    return [dict.fromkeys(column_names, str(medication_id)) for medication_id in ids]


def test_json_lines_are_read_completely_and_in_order_across_partitions(
    sources, folder, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    lines = map(json.dumps, make_prescriptions(*range(528)))
    (folder / "medications_log.json").write_text("\ufeff" + "\n\n".join(lines))
    df = sources.read(catalog.MEDICATIONS)
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert [int(row.medication_id) for row in df.orderBy("row_seq").collect()] == list(
        range(528)
    )


@pytest.mark.parametrize(
    "layout", ["[{0}]\n[{0}]", "[{0}] [{0}]", "{0}\n{0} {0}", "{0}\n{0} x"]
)
def test_trailing_content_after_json_value_is_rejected(sources, folder, layout):
    (folder / "medications_log.json").write_text(
        layout.format(json.dumps(*make_prescriptions(1)))
    )
    with pytest.raises(SourceError, match="medications_log.json is empty or malformed"):
        sources.read(catalog.MEDICATIONS)


WRITERS = {
    "csv": lambda rows, path: pyarrow.csv.write_csv(pa.Table.from_pylist(rows), path),
    "json": lambda rows, path: path.write_text(json.dumps(rows, indent=1)),
    "parquet": lambda rows, path: pq.write_table(pa.Table.from_pylist(rows), path),
}


@pytest.mark.parametrize("suffix", WRITERS)
def test_files_are_read_and_validated_recursively(spark, folder, suffix):
    dataset_dir = folder / f"medications_log.{suffix}"
    write = WRITERS[suffix]
    (dataset_dir / "2025" / "03").mkdir(parents=True)
    edge_case_values = ['a,"b"\r\nc\\', " 007 ", "😀"]
    write(make_prescriptions(1), dataset_dir / f"top.{suffix}")
    write(
        make_prescriptions(*edge_case_values),
        dataset_dir / "2025" / "03" / f"deep.{suffix}",
    )
    df = read_dataset(spark, str(dataset_dir), catalog.MEDICATIONS)
    assert sorted(row.status for row in df.collect()) == sorted(
        ["1", *edge_case_values]
    )

    write(
        make_prescriptions(3, without="medication_id"),
        dataset_dir / "2025" / f"faulty.{suffix}",
    )
    with pytest.raises(
        SourceError, match=rf"2025/faulty.{suffix} lacks .*medication_id"
    ):
        read_dataset(spark, str(dataset_dir), catalog.MEDICATIONS)


def test_partition_column_is_discovered_from_directory_names(sources, folder):
    table = pa.Table.from_pylist(make_prescriptions("a", "b"))
    pq.write_to_dataset(
        table, folder / "medications_log.parquet", partition_cols=["route"]
    )
    assert collect_sorted_rows(
        sources.read(catalog.MEDICATIONS), "status", "route"
    ) == [("a", "a"), ("b", "b")]


@pytest.mark.parametrize(
    "name", ["diagnoses_icd10.csv", "diagnoses_icd10.csv/part.csv"]
)
def test_empty_csv_error_includes_file_name(sources, folder, name):
    (folder / name).parent.mkdir(exist_ok=True)
    (folder / name).touch()
    with pytest.raises(SourceError, match=f"{name} is empty"):
        sources.read(catalog.DIAGNOSES)


def test_control_totals_count_struct_fields(spark, odd_sources):
    totals_df = source_load_totals(spark, odd_sources).filter(
        "dataset = 'site_beta_patients'"
    )
    assert collect_sorted_rows(totals_df, "file_format", "row_count", "text_cells") == [
        ("parquet", 4, 28)
    ]


def test_rejected_csv_files_and_records_are_quarantined(spark, odd_sources, lake):
    ingest.ingest_csv_diagnoses(spark, odd_sources, lake.root)
    rejected_df = ingest.read_quarantine(lake, catalog.DIAGNOSES)
    assert collect_sorted_rows(
        rejected_df.selectExpr("file_path", "record_no", "left(problem, 27)")
    ) == [
        ("d1/diagnoses_icd10.csv", 2, "10 fields, header has 9"),
        ("d2/diagnoses_icd10.csv", None, "missing columns: patient_id"),
        ("d3/diagnoses_icd10.csv", None, "no header"),
    ]


@pytest.mark.parametrize(
    ("job", "dataset", "drops"),
    [
        (ingest.ingest_json_patients, catalog.BETA_PATIENTS, "d2 d3 d4 d5 d7 d8"),
        (ingest.ingest_lab_range_documents, catalog.LAB_RANGES, "d2 d3"),
    ],
)
def test_unreadable_documents_are_quarantined(
    spark, odd_sources, lake, job, dataset, drops
):
    job(spark, odd_sources, lake.root)
    paths = collect_sorted_rows(ingest.read_quarantine(lake, dataset), "file_path")
    assert [path.split("/")[0] for (path,) in paths] == drops.split()
