"""Ingest small files delivered by external clinics, quarantining invalid files and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.cleaning import recipes
from wardlake.sources import catalog, deliveries, records
from wardlake.sources.folder import SourceFolder
from wardlake.storage.json_output import utc_now
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table


def ingest_csv_diagnoses(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse each delivery's diagnoses CSV into raw records, numbered within their file."""
    parsed_df = records.parse_csv_files(
        _read_file_versions(spark, source_dir), catalog.DIAGNOSES
    )
    return _write_to_staging(Lake.at(spark, lake_dir), catalog.DIAGNOSES, parsed_df)


def ingest_json_patients(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten each delivery's nested patient JSON into raw records with standard column names."""
    fields = recipes.BETA_PATIENTS.fields
    parsed_df = records.parse_json_files(
        _read_file_versions(spark, source_dir), catalog.BETA_PATIENTS
    )
    flattened_df = parsed_df.selectExpr(
        "file_path",
        "record_no",
        *(f"record.{'.'.join(field.path)} AS {field.name}" for field in fields),
        "problem",
    )
    return _write_to_staging(
        Lake.at(spark, lake_dir), catalog.BETA_PATIENTS, flattened_df
    )


def ingest_lab_range_documents(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse each delivery's JSON document of lab reference ranges into one row per test."""
    parsed_df = records.parse_lab_ranges(_read_file_versions(spark, source_dir))
    return _write_to_staging(Lake.at(spark, lake_dir), catalog.LAB_RANGES, parsed_df)


def ingest_gene_documents(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse each delivery's JSON document of tracked genes into one row per gene."""
    parsed_df = records.parse_genes(_read_file_versions(spark, source_dir))
    return _write_to_staging(Lake.at(spark, lake_dir), catalog.GENES, parsed_df)


def raw_file_manifest(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Record each delivered file's size, checksum, record count and column names as first landed.

    The manifest grows with each delivery, so it is a table sorted by path rather than a document.
    """
    lake = Lake.at(spark, lake_dir)
    manifest = Table(
        spark, lake.path("quality", "delivery_manifest"), sort_by=("file_path",)
    )
    entries_df = deliveries.describe_landed_files(
        _read_file_versions(spark, source_dir)
    )
    manifest.replace(entries_df.withColumn("processing_timestamp", lit(utc_now())))
    return manifest.read().select(*entries_df.columns)


def read_quarantine(lake: Lake, dataset: catalog.Dataset) -> DataFrame:
    """Read the files and records quarantined by the latest ingestion, with their ``problem``."""
    return (
        _staging_table(lake, dataset)
        .read()
        .filter("outcome = 'quarantined'")
        .drop("outcome")
    )


def _read_file_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceFolder(spark, source_dir).read(catalog.DELIVERED_FILES)


def _staging_table(lake: Lake, dataset: catalog.Dataset) -> Table:
    return Table(
        lake.spark,
        lake.path("staging", "ingested", dataset.name),
        partition_by="outcome",
    )


def _write_to_staging(
    lake: Lake, dataset: catalog.Dataset, parsed_df: DataFrame
) -> DataFrame:
    """Write the loaded and quarantined partitions in one pass and return the loaded rows."""
    table = _staging_table(lake, dataset)
    table.replace(
        parsed_df.selectExpr(
            "*", "IF(problem IS NULL, 'loaded', 'quarantined') AS outcome"
        )
    )
    return table.read().filter("outcome = 'loaded'").drop("problem", "outcome")
