"""End-to-end batch pipeline, from source ingestion to manifest generation."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace

from wardlake.cleaning.recipes import DEFAULT_DATE_OPTIONS, DateOptions
from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.operators.joins import union_all
from wardlake.plans.charts import export_charts
from wardlake.plans.landing import LANDED_DATASETS, land_sources, write_raw_manifest
from wardlake.plans.quality import write_quality_report
from wardlake.plans.refine import build_refined_zone
from wardlake.plans.summary import publish_summary, store_lookups
from wardlake.session import run_concurrently
from wardlake.sources.catalog import SOURCE_DATASETS
from wardlake.sources.folder import SourceFolder
from wardlake.storage.json_output import utc_now
from wardlake.storage.lake import REFINED_TABLES, Lake
from wardlake.storage.manifest import verify_manifest, write_manifest


def lake_full_refresh(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    call_rule: ReliableCallRule = DEFAULT_CALL_RULE,
    dates: DateOptions = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Ingest the sources, rebuild the refined zone, and publish reports, charts and manifests.

    All datasets are validated before anything is written. The refined zone reflects the current
    sources, whereas the raw zone keeps the first ingested version. Each step either overwrites its
    output or is skipped if that output is complete, so rerunning completes an interrupted run.
    Manifests are written last and mark the run as complete. Returns the size of each refined table.
    """
    sources = SourceFolder(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    sources.require(LANDED_DATASETS)
    audits, _, _ = run_concurrently(
        spark,
        [
            partial(
                build_refined_zone, sources, lake, call_rule=call_rule, dates=dates
            ),
            partial(land_sources, sources, lake),
            partial(store_lookups, sources, lake),
        ],
    )
    write_quality_report(
        lake, [audits[dataset.name] for dataset in SOURCE_DATASETS], call_rule
    )
    publish_summary(lake, as_of)
    export_charts(spark, lake.root, as_of)

    finished_at = utc_now()
    manifest_writers = (write_raw_manifest, write_refined_manifest)
    run_concurrently(
        spark, [partial(writer, lake, finished_at) for writer in manifest_writers]
    )
    return refined_table_sizes(lake)


def refined_zone_manifest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the refined zone, write its manifest and return verification results by directory."""
    lake = Lake.at(spark, lake_dir)
    build_refined_zone(SourceFolder(spark, source_dir), lake)
    write_refined_manifest(lake, utc_now())
    return (
        verify_manifest(spark, lake.path("refined"))
        .groupBy(regexp_replace("file_name", "/[^/]*$", "").alias("folder"))
        .agg(
            expr("sum(row_count) AS row_count"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(schema.name)))) AS column_names"
            ),
            expr("count_if(status != 'intact') AS mismatched_files"),
            expr("count(*) AS file_count"),
            expr("sum(byte_count) AS byte_count"),
        )
        .filter("row_count > 0")
    )


def verify_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return raw and refined files modified, removed or added since the manifests were written."""
    lake = Lake.at(spark, lake_dir)
    return union_all(
        verify_manifest(spark, lake.path(zone))
        .filter("status != 'intact'")
        .select(lit(zone).alias("zone"), "file_name", "status")
        for zone in ("raw", "refined")
    )


def verify_zone_manifest(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Verify every CSV, JSON and Parquet file in a zone against its manifest (read-only)."""
    return verify_manifest(spark, str(zone_dir)).selectExpr(
        "file_name AS file_path",
        "status",
        "sha256_checksum AS manifest_sha256",
        "found_sha256",
        "row_count AS manifest_records",
        "found_records",
    )


def write_refined_manifest(lake: Lake, timestamp: str) -> None:
    """Write the file manifest for the refined zone."""
    write_manifest(lake.spark, lake.path("refined"), timestamp)


def refined_table_sizes(lake: Lake) -> DataFrame:
    """Return the row, key and distinct patient counts for each refined table.

    Keys are unique within a table, so they don't need a distinct count.
    """
    return union_all(
        lake.refined(table)
        .read()
        .selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count({table.key}) AS key_count",
            "count(DISTINCT patient_id) AS patient_count",
        )
        for table in REFINED_TABLES
    )
