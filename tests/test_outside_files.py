"""Tests for mirroring, verifying and loading external files. All files and defects are synthetic."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    DIAGNOSES_HEADER,
    LATE_RECEIVED_AT,
    make_alpha_patient,
    make_diagnosis,
    make_raw_df,
    write_sources,
)
from tests.metrics import collect_stage_metrics
from wardlake.analytics.master import build_master
from wardlake.plans.clinic_files import (
    load_deliveries,
    load_deliveries_into_lake,
    read_load_log,
)
from wardlake.plans.landing import mirror_source_tree
from wardlake.plans.refine import build_refined_zone
from wardlake.plans.refresh import verify_zone_manifest
from wardlake.sources import catalog
from wardlake.sources.folder import SourceFolder
from wardlake.storage.json_output import write_document
from wardlake.storage.manifest import get_manifest_table, write_manifest
from wardlake.tables import PATIENT_MASTER_INPUTS, open_tables

FILE_TREE = {
    "a b+%20/deep/er/unknown.CSV": b'\xef\xbb\xbfx,y\r\n\r\n"1\n2",3\r\n4\r5\n',
    "_hidden/.name.json": b'{"k": {"x": 1}, "k": 2}',
    "empty.csv": b"",
    "broken.json": b"[NaN]",
    "large.csv": b"x\n" + (b"y" * 999 + b"\n") * 9000,
    "notes.txt": b"passed over",
    "a b+%20/.csv": b"no stem",
    "manifest.json": b"{}",
}


def test_mirror_skips_landed_files_and_verification_detects_changes(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "source"
    raw_dir = Path(lake.path("raw"))
    for name, content in FILE_TREE.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(content)
    *supported, text_file, no_stem_file, manifest_file = FILE_TREE
    skipped = {
        text_file: "passed_over",
        no_stem_file: "passed_over",
        manifest_file: "reserved",
    }
    first_run = dict(mirror_source_tree(spark, str(source_dir), lake.root).collect())
    assert first_run == dict.fromkeys(supported, "landed") | skipped
    assert all((raw_dir / name).read_bytes() == FILE_TREE[name] for name in supported)

    # Landed files are not overwritten or re-read, so tampering remains detectable.
    (source_dir / "empty.csv").write_text("changed")
    (raw_dir / "broken.json").write_text("[1,2]")
    pq.write_table(pa.table({"x": [1, 2, 3]}), source_dir / "late.parquet")
    second_run = dict(mirror_source_tree(spark, str(source_dir), lake.root).collect())
    assert second_run == dict.fromkeys(supported, "kept") | skipped | {
        "late.parquet": "landed"
    }

    (raw_dir / "_hidden/.name.json").rename(raw_dir / "moved.json")
    results = verify_zone_manifest(spark, raw_dir).collect()
    assert {
        row[0]: (row.status, row.manifest_records, row.found_records) for row in results
    } == {
        supported[0]: ("intact", 2, 2),
        "_hidden/.name.json": ("missing", 2, None),
        "moved.json": ("added", None, 2),
        "empty.csv": ("intact", None, None),
        "broken.json": ("changed", None, 2),
        "large.csv": ("intact", 9000, 9000),
        "late.parquet": ("intact", 3, 3),
    }
    assert hashlib.sha256(FILE_TREE["large.csv"]).hexdigest() in {
        row.found_sha256 for row in results
    }


def _file(row_seq, path, *lines):
    return {
        "file_path": path,
        "content": "\n".join(lines),
        "row_seq": row_seq,
        "received_at": LATE_RECEIVED_AT,
    }


def test_clinic_files_merge_out_of_order_and_report_load_counts(spark, lake, tmp_path):
    registration = dict.fromkeys(catalog.BETA_PATIENTS.schema.names) | {
        "name": {"given": "RenÃ©"}
    }
    registrations = [
        registration | {"patientID": patient_id} for patient_id in ("p1", "p9")
    ]
    earlier_file = _file(
        1, "d1/diagnoses_icd10.csv", DIAGNOSES_HEADER, "new,p9,B10", "new,p9,B11"
    )
    later_files = [
        _file(
            2, "d2/diagnoses_icd10.csv", DIAGNOSES_HEADER, "tie,p1,Z00", "new,p8,B12"
        ),
        _file(
            3,
            "d3/diagnoses_icd10.csv",
            DIAGNOSES_HEADER,
            "thin,p1,C10,3/5/2024",
            "x" + "," * 8,
        ),
        _file(4, "d3/site_beta_patients.json", json.dumps(registrations)),
        _file(5, "d3/medications_log.json", "[{"),
        _file(6, "d3/genomics_variants.csv", "variant_id"),
    ]
    rows_by_dataset = {
        catalog.ALPHA_PATIENTS: [make_alpha_patient("p1")],
        catalog.DIAGNOSES: [
            make_diagnosis("tie"),
            make_diagnosis("thin", patient_id="p7"),
        ],
        catalog.DELIVERED_FILES: later_files,
    }
    load_deliveries_into_lake(
        spark, write_sources(tmp_path / "sources", rows_by_dataset), lake.root
    )
    summary_df = load_deliveries(
        lake,
        make_raw_df(spark, catalog.DELIVERED_FILES, [earlier_file, *later_files] * 2),
    )
    assert collect_sorted_rows(summary_df.drop("dataset")) == [
        ("d1/diagnoses_icd10.csv", "ok", 2, 0, 1, 0),
        ("d2/diagnoses_icd10.csv", "ok", 2, 0, 0, 0),
        ("d3/diagnoses_icd10.csv", "ok", 2, 1, 1, 0),
        ("d3/medications_log.json", "unreadable", 0, 0, 0, 0),
        ("d3/site_beta_patients.json", "ok", 2, 0, 1, 2),
    ]
    tables = open_tables(spark, lake.root)
    codes = dict(tables.diagnoses().select("diagnosis_id", "icd10_code").collect())
    assert codes == {"tie": "A10.1", "thin": "C10", "new": "B10"}
    master_df = tables.patient_master()
    assert collect_sorted_rows(master_df, "patient_id", "first_name") == [
        ("p1", "Ana"),
        ("p9", "René"),
    ]
    assert_same_rows(
        master_df.collect(),
        build_master(*tables.several(*PATIENT_MASTER_INPUTS)).collect(),
    )
    quarantined_paths = {
        row.file_path for row in read_load_log(lake, "quarantine").collect()
    }
    assert quarantined_paths == {"d3/diagnoses_icd10.csv", "d3/medications_log.json"}
    verification_df = verify_zone_manifest(spark, lake.path("refined"))
    assert set(collect_sorted_rows(verification_df, "status")) == {("intact",)}


def test_loading_notes_does_not_rewrite_patient_master_files(spark, lake, tmp_path):
    rows_by_dataset = {catalog.ALPHA_PATIENTS: [make_alpha_patient("p1")]}
    build_refined_zone(
        SourceFolder(spark, write_sources(tmp_path / "sources", rows_by_dataset)), lake
    )
    tables = open_tables(spark, lake.root)
    original_files = sorted(tables.patient_master().inputFiles())

    notes_file = _file(
        1,
        "d1/clinical_notes_metadata.csv",
        ",".join(catalog.NOTES.schema.names),
        "n,p1",
    )
    summary_df = load_deliveries(
        lake, make_raw_df(spark, catalog.DELIVERED_FILES, [notes_file])
    )
    assert collect_sorted_rows(summary_df, "status", "rows_kept") == [("ok", 1)]
    assert collect_sorted_rows(tables.notes(), "note_id", "patient_id") == [("n", "p1")]
    assert not lake.records(catalog.NOTES).stages_without("settled")
    assert sorted(tables.patient_master().inputFiles()) == original_files


@pytest.mark.parametrize("count", [0, 200])
def test_manifest_entries_are_not_collected_to_the_driver(
    spark, tmp_path, configure, count
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (zone_dir := tmp_path / "zone").mkdir()
    for index in range(count):
        (zone_dir / f"{index}.csv").write_text(
            ",".join(f"é{index} {n}" for n in range(200)), "utf-8"
        )
    stages = collect_stage_metrics(
        spark, lambda: write_manifest(spark, str(zone_dir), "now")
    )
    assert sum(stage.resultSize() for stage in stages) < 400_000

    entries_df = get_manifest_table(spark, str(zone_dir)).read().orderBy("file_name")
    expected_manifest = {"zone": "zone", "generated_at": "now", "files": entries_df}
    write_document(spark, str(tmp_path / "expected.json"), expected_manifest)
    manifest_bytes = (zone_dir / "manifest.json").read_bytes()
    assert manifest_bytes == (tmp_path / "expected.json").read_bytes()
    assert len(json.loads(manifest_bytes)["files"]) == count
    assert not list(zone_dir.rglob("_draft*"))
