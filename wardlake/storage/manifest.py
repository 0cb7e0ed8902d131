"""Write and verify zone manifests, which list each data file's row count, schema and SHA-256.

Entries are stored in a table inside the zone, which is read by later runs and by verification.
``manifest.json`` exposes the same information to users and external tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from wardlake.sources.catalog import SUPPORTED_FORMATS
from wardlake.storage import files, tree
from wardlake.storage.json_output import write_listing
from wardlake.storage.merging import STAGING_DIR
from wardlake.storage.scratch import materialize
from wardlake.storage.table import Table

MANIFEST_NAME = "manifest.json"

_ENTRIES_DIR = "_manifest_entries"
# Directories within a zone that this library and Spark use for internal files.
_INTERNAL_DIRS = (_ENTRIES_DIR, STAGING_DIR, "_temporary")


def has_data_suffix() -> Column:
    """Check that ``file_name`` has a non-empty stem and a supported extension, ignoring case."""
    return col("file_name").rlike(rf"[^/]\.(?i:{'|'.join(SUPPORTED_FORMATS)})\z")


def is_manifest_path() -> Column:
    """Check whether ``file_name`` is a path reserved for the zone's manifest."""
    return substring_index("file_name", "/", 1).isin(MANIFEST_NAME, _ENTRIES_DIR)


def get_manifest_table(spark: SparkSession, zone_dir: str) -> Table:
    """Return the table that stores a zone's manifest entries."""
    return Table(spark, files.join(zone_dir, _ENTRIES_DIR))


def write_manifest(
    spark: SparkSession, zone_dir: str, timestamp: str, immutable: bool = False
) -> None:
    """Write a manifest of all data files under ``zone_dir``, sorted by path.

    In an ``immutable`` zone, files already in the manifest keep their entries and are not reread,
    so verification still detects any that have been modified.
    """
    table = get_manifest_table(spark, zone_dir)
    files_df = _list_data_files(spark, zone_dir)
    if immutable and table.is_complete():
        files_df = materialize(files_df)
        existing_df = table.read().drop("processing_timestamp")
        new_files_df = files_df.join(existing_df, "file_name", "left_anti")
        new_entries_df = tree.describe_files(
            new_files_df.repartition(spark.sparkContext.defaultParallelism), zone_dir
        )
        entries_df = materialize(
            new_entries_df.unionByName(
                existing_df.join(files_df, "file_name", "left_semi")
            )
        )
    else:
        entries_df = tree.describe_files(files_df, zone_dir)
    table.replace(entries_df.withColumn("processing_timestamp", lit(timestamp)))
    manifest_df = table.read().orderBy("file_name")
    metadata = {"zone": zone_dir.rsplit("/", 1)[-1], "generated_at": timestamp}
    write_listing(
        files.join(zone_dir, MANIFEST_NAME), metadata, "files", manifest_df, table.path
    )


def verify_manifest(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Compare a zone's data files against its manifest.

    Return all manifest entries and unlisted files with ``found_sha256``, ``found_records`` and a
    ``status`` of 'intact', 'changed' (checksum mismatch), 'missing' or 'added'.
    """
    actual_df = tree.describe_files(
        _list_data_files(spark, zone_dir), zone_dir
    ).selectExpr(
        "file_name", "sha256_checksum AS found_sha256", "row_count AS found_records"
    )
    status = expr("""
        CASE WHEN found_sha256 IS NULL THEN 'missing'
             WHEN sha256_checksum IS NULL THEN 'added'
             WHEN sha256_checksum != found_sha256 THEN 'changed'
             ELSE 'intact'
        END""")
    entries_df = get_manifest_table(spark, zone_dir).read()
    return entries_df.join(actual_df, "file_name", "full").withColumn("status", status)


def _list_data_files(spark: SparkSession, zone_dir: str) -> DataFrame:
    is_internal = col("file_name").rlike(f"(^|/)({'|'.join(_INTERNAL_DIRS)})/")
    is_manifest = substring_index("file_name", "/", -1) == MANIFEST_NAME
    return tree.list_files(spark, zone_dir).filter(
        has_data_suffix() & ~is_internal & ~is_manifest
    )
