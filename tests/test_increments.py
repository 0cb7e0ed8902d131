"""Tests for incremental upserts into stored tables, including recovery from interrupted merges."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import LATE_RECEIVED_AT, make_lab_result, make_raw_df, write_sources
from tests.metrics import collect_stage_metrics
from wardlake.cleaning import recipes
from wardlake.cleaning.cells import clean
from wardlake.plans.lab_store import upsert_lab_results
from wardlake.sources import catalog
from wardlake.storage import files, versioned
from wardlake.storage.lake import LAB_RESULTS, PATIENT_MASTER, PATIENTS, VARIANTS
from wardlake.storage.merging import MergeResult, MergeableTable
from wardlake.storage.table import Table

EXISTING_ROWS = [
    make_lab_result("old", collection_date="2021-01-01"),
    make_lab_result("moves", None, collection_date="2022-01-01"),
    make_lab_result("stays", collection_date="2023-01-01"),
    make_lab_result(None, collection_date="2023-01-01"),
]
INCOMING_ROWS = [
    make_lab_result("moves", collection_date="2023-06-01", row_seq=200),
    make_lab_result("old", "1", collection_date="2021-01-01", row_seq=201),
    make_lab_result("new", collection_date="2024-01-01", row_seq=202),
    make_lab_result(None, collection_date="2023-01-01", row_seq=1),
]
EXPECTED_MERGED_ROWS = [
    ("moves", "2023", 200),
    ("new", "2024", 202),
    ("old", "2021", 100),
    ("stays", "2023", 102),
    (None, "2023", 1),
]


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def table(spark, lake):
    lab_table = lake.refined(LAB_RESULTS)
    lab_table.replace(
        clean(
            make_raw_df(spark, catalog.LAB_RESULTS, EXISTING_ROWS), recipes.LAB_RESULTS
        )
    )
    return lab_table


@pytest.fixture
def delivery(spark):
    return make_raw_df(spark, catalog.LAB_RESULTS, INCOMING_ROWS)


def read_table_rows(table):
    return collect_sorted_rows(
        table.read(), "lab_result_id", "collection_year", "row_seq"
    )


def read_data_files(table, year="*"):
    paths = Path(table.path).glob(f"collection_year={year}/*.parquet")
    return {path: path.read_bytes() for path in paths}


def test_unchanged_rows_are_not_shuffled_when_file_is_split_across_tasks(
    spark, tmp_path, configure
):
    def make_df(step, value):
        return spark.range(0, 20_000, step, 1).selectExpr(
            "id", f"{value} AS n", "'a' AS part"
        )

    table = MergeableTable(spark, str(tmp_path / "table"), ("id",), "part")
    table.replace(make_df(1, 0).limit(0))
    table.writer(make_df(1, 0)).mode("append").option("parquet.block.size", 8192).save(
        table.path
    )
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    changes_df = make_df(1000, 1).selectExpr("id", "false AS is_new")
    stages = collect_stage_metrics(
        spark, lambda: table.replace_keys("id", changes_df, make_df(1000, 1)).settle()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 200
    expected = [(row_id, int(row_id % 1000 == 0), "a") for row_id in range(20_000)]
    assert sorted(map(tuple, table.read().collect())) == expected


@pytest.mark.parametrize(
    "step", [(MergeableTable, "_publish"), (MergeResult, "settle")]
)
def test_upsert_retry_after_crash_preserves_change_types(
    spark, lake, tmp_path, monkeypatch, step
):
    rows = EXISTING_ROWS + [
        row | {"received_at": LATE_RECEIVED_AT} for row in INCOMING_ROWS
    ]
    source_dir = write_sources(tmp_path / "sources", {catalog.LAB_RESULTS: rows})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, stop)
        upsert_lab_results(spark, source_dir, lake.root)
    changed_df = upsert_lab_results(spark, source_dir, lake.root).filter(
        "change_type != 'unchanged'"
    )
    change_types = dict(changed_df.select("lab_result_id", "change_type").collect())
    assert change_types == {"moves": "updated", "new": "inserted", None: "updated"}


def test_versioned_reads_are_correct_after_snapshots_and_retried_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    table = versioned.VersionedTable(spark, str(tmp_path / "table"), "id")

    def make_df(*rows):
        return spark.createDataFrame(rows, "id string, n int")

    assert table.latest_version() is None
    table.create(make_df(("a", 0), ("b", 0), (None, 0)))
    table.upsert(1, make_df((None, 1), ("c", 1)))
    table.upsert(2, make_df(("abandoned attempt", 2)))
    table.replace_keys(2, make_df(("a", 0), ("c", 0)).select("id"), make_df(("a", 2)))
    table.replace_keys(3, make_df(("b", 0), ("c", 0)).select("id"), make_df(("c", 3)))

    assert table.latest_version() == 3
    assert dict(table.read(1).collect()) == {"a": 0, "b": 0, "c": 1, None: 1}
    assert dict(table.read(2).collect()) == {"a": 2, "b": 0, None: 1}
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 3), (None, 1)]
