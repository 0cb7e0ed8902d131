"""Tests for full refresh output, idempotency and resumability."""

import datetime as dt
import hashlib
import json
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.made_up import write_sources
from wardlake import cli
from wardlake.plans import refine
from wardlake.plans.lab_store import read_lab_results_for_period
from wardlake.plans.quality import quality_report
from wardlake.plans.refresh import lake_full_refresh, refined_zone_manifest
from wardlake.reports.risk import site_risk_scorecard
from wardlake.sources.formats import SourceError
from wardlake.storage.lake import LAB_RESULTS, REFINED_TABLES, VARIANTS


def read_json(path):
    return json.loads(path.read_text())


def test_manifest_is_aggregated_by_folder(spark, odd_sources):
    folders = {
        row.folder: row for row in refined_zone_manifest(spark, odd_sources).collect()
    }
    partitions = {
        f"lab_results/collection_year={year}" for year in (2024, 2025, "unknown")
    }
    assert (
        folders.keys()
        == {table.name for table in REFINED_TABLES} - {"lab_results"} | partitions
    )
    assert sum(folders[partition].row_count for partition in partitions) == 12
    assert {len(folders[partition].column_names) for partition in partitions} == {10}
    assert {row.mismatched_files for row in folders.values()} == {0}


def test_nothing_is_written_if_a_dataset_is_missing(spark, lake, tmp_path):
    source_dir = write_sources(tmp_path / "sources", {})
    Path(source_dir, "icd10_chapters.parquet").unlink()
    with pytest.raises(SourceError, match="icd10_chapters"):
        lake_full_refresh(spark, source_dir, lake.root)
    assert not Path(lake.root).exists()


def test_output_files_are_snappy_compressed_and_sorted_across_tasks(
    spark, data_root, lake, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    refine.refine_lab_results(spark, data_root / "sf0.001", lake.root)
    refine.refine_diagnoses(spark, data_root / "sf0.001", lake.root)
    refined_dir = Path(lake.path("refined"))
    sort_columns = {
        refined_dir / "diagnoses": ["diagnosis_id"],
        **dict.fromkeys(
            refined_dir.glob("lab_results/*=*"), ["collection_date", "lab_result_id"]
        ),
    }
    assert len(list(refined_dir.glob("lab_results/*=2024/*.parquet"))) > 1
    for folder, columns in sort_columns.items():
        part_files = [pq.ParquetFile(path) for path in sorted(folder.glob("*.parquet"))]
        rows = [
            row
            for part_file in part_files
            for row in part_file.read(columns).to_pylist()
        ]
        sort_keys = [
            [(row[name] is None, row[name]) for name in columns] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert part_files[0].metadata.row_group(0).column(0).compression == "SNAPPY"


def test_cli_passes_options_to_jobs(spark, odd_sources, lake, tmp_path, capsys):
    call_rule = '{"version": "v2", "read_depth_min": 29}'
    options = ["--lake-dir", lake.root, "--call-rule", call_rule]
    cli.main(["refine_genomics_variants", odd_sources, *options])
    assert "withdrawn" in capsys.readouterr().out
    audit = read_json(Path(lake.path("quality", "audits", f"{VARIANTS.name}.json")))
    assert audit["metadata"] == {"reliable_call_rule": "v2"}

    output_path = str(tmp_path / "ages")
    cli.main(
        ["patient_ages", odd_sources, "--as-of", "1980-03-15", "--output", output_path]
    )
    assert (
        spark.read.parquet(output_path).filter("patient_id = 'p1'").first().age_days
        == 10
    )

    with pytest.raises(SystemExit, match="1"):
        cli.main(["export_charts", lake.root])
    assert "no completely written table" in capsys.readouterr().err
