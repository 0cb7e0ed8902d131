"""The raw zone: an immutable copy of every dataset as it was first delivered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources.catalog import REFERENCE_DATASETS, SOURCE_DATASETS, Dataset
from wardlake.sources.folder import SourceFolder
from wardlake.sources.formats import SourceError
from wardlake.storage import files, tree
from wardlake.storage.json_output import utc_now
from wardlake.storage.lake import Lake
from wardlake.storage.manifest import has_data_suffix, is_manifest_path, write_manifest
from wardlake.storage.scratch import materialize

LANDED_DATASETS = (*SOURCE_DATASETS, *REFERENCE_DATASETS)


def land_sources(sources: SourceFolder, lake: Lake) -> set[str]:
    """Land the datasets that are missing or incomplete in the raw zone, and return their names."""
    pending_datasets = [
        dataset for dataset in LANDED_DATASETS if not lake.raw(dataset).is_complete()
    ]

    def land_dataset(dataset: Dataset) -> None:
        lake.raw(dataset).replace(sources.delivered(dataset))

    run_concurrently(
        lake.spark, [partial(land_dataset, dataset) for dataset in pending_datasets]
    )
    return {dataset.name for dataset in pending_datasets}


def write_raw_manifest(lake: Lake, timestamp: str) -> None:
    """Write the raw zone's file manifest, reading only new files."""
    write_manifest(lake.spark, lake.path("raw"), timestamp, immutable=True)


def mirror_source_tree(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Copy new CSV, JSON and Parquet files under ``source_dir`` to the raw zone, byte for byte.

    Returns each source file's ``outcome``: 'landed' if copied in this run, 'kept' if already
    present, 'passed_over' if its extension is unsupported, or 'reserved' if it would overwrite the
    zone's manifest. A copy gets its final name only once complete, so a rerun resumes an
    interrupted run.
    """
    lake = Lake.at(spark, lake_dir)
    if not files.exists(spark, source_dir):
        raise SourceError(f"There is no folder {source_dir}")
    landed_df = tree.list_files(spark, lake.path("raw")).selectExpr(
        "file_name", "true AS has_landed"
    )
    outcome = (
        when(~has_data_suffix(), "passed_over")
        .when(is_manifest_path(), "reserved")
        .when(col("has_landed"), "kept")
        .otherwise("landed")
    )
    source_files_df = tree.list_files(spark, source_dir).join(
        landed_df, "file_name", "left"
    )
    report_df = materialize(
        source_files_df.select("file_name", outcome.alias("outcome"))
    )
    new_files_df = report_df.filter("outcome = 'landed'").repartition(
        spark.sparkContext.defaultParallelism
    )
    materialize(tree.copy_files(new_files_df, source_dir, lake.path("raw")))
    write_raw_manifest(lake, utc_now())
    return report_df.withColumnRenamed("file_name", "file_path")


def raw_zone_landing(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land all source and reference datasets, and report their stored row and column counts.

    Landing runs twice as an idempotency check: a dataset is rewritten in the second run only if
    its first copy wasn't recognized as complete.
    """
    sources = SourceFolder(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    written_first_run = land_sources(sources, lake)
    written_second_run = land_sources(sources, lake)
    write_raw_manifest(lake, utc_now())

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        landed_df = lake.raw(dataset).read()
        return landed_df.selectExpr(
            f"'{dataset.name}' AS dataset",
            "count(*) AS row_count",
            f"{len(landed_df.columns)} AS column_count",
            f"{dataset.name in written_first_run} AS written_first_run",
            f"{dataset.name in written_second_run} AS written_second_run",
        )

    return union_all(map(summarize_dataset, LANDED_DATASETS))
