"""Queries over a table of delivered files, with one row per version of a ``file_path``.

Paths have the form ``DROP/name`` or deeper, where DROP is a delivery folder. A file's landed
version has the lowest ``row_seq`` and its current version has the highest. File metadata is
computed before any shuffle to avoid shuffling file contents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    expr,
    get,
    lower,
    regexp_extract,
    size,
    sort_array,
    substring_index,
    when,
)

from wardlake.functions.documents import (
    csv_fields,
    parse_csv_records,
    parse_json_array,
    parse_json_object,
)
from wardlake.operators.dedup import first_per_key
from wardlake.sources.catalog import SOURCE_DATASETS, SUPPORTED_FORMATS
from wardlake.storage.manifest import MANIFEST_NAME

_SUFFIX_PATTERN = rf"\.((?i:{'|'.join(SUPPORTED_FORMATS)}))\z"
_DROP_FILE_PATTERN = rf"^([^/]*)/([^/]+){_SUFFIX_PATTERN}"


def has_supported_suffix() -> Column:
    """Check whether ``file_path`` has a supported suffix (case-insensitive)."""
    return col("file_path").rlike(_SUFFIX_PATTERN)


def fingerprint() -> list[Column]:
    """Return ``byte_count`` and ``sha256`` columns for the UTF-8 encoded ``content``."""
    return [
        expr("bigint(octet_length(content)) AS byte_count"),
        expr("sha2(content, 256) AS sha256"),
    ]


def discover_files(versions_df: DataFrame) -> DataFrame:
    """Select one file per drop and dataset. If stems match, use the path that sorts last."""
    return (
        _filter_top_level_files(versions_df)
        .groupBy("drop_name", "dataset")
        .agg(
            expr("max(file_path) AS file_path"),
            # Paths with the same stem differ only in the suffix and its case, so the set is small.
            expr("bigint(size(collect_set(file_path))) AS candidate_count"),
        )
        .select(
            "drop_name",
            "dataset",
            "file_path",
            _file_format().alias("file_format"),
            "candidate_count",
            _is_source_dataset().alias("is_expected"),
        )
    )


def validate_required_columns(
    versions_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Check the current version of each discovered source file for its required columns."""
    required_columns = coalesce(
        *(
            when(
                col("dataset") == dataset.name,
                expr(f"array{(*sorted(dataset.required),)}"),
            )
            for dataset in SOURCE_DATASETS
        )
    )
    metadata_df = _with_file_metadata(
        _filter_top_level_files(versions_df).filter(_is_source_dataset())
    )
    current_df = first_per_key(
        metadata_df, "drop_name", "dataset", order="file_path DESC, row_seq DESC"
    )
    missing = array_except(required_columns, "column_names")
    status = when(missing.isNull(), "unreadable").when(
        size(missing) > 0, "missing_columns"
    )
    return current_df.select(
        "file_path",
        "dataset",
        status.otherwise("ok").alias("status"),
        missing.alias("missing_columns"),
        array_except("column_names", required_columns).alias("other_columns"),
        *passthrough_columns,
    )


def describe_landed_files(versions_df: DataFrame) -> DataFrame:
    """Return the format, size, checksum, record count and columns of each landed file version."""
    metadata_df = _with_file_metadata(_filter_data_files(versions_df)).select(
        "file_path",
        "file_format",
        *fingerprint(),
        "record_count",
        "column_names",
        "row_seq",
    )
    return first_per_key(metadata_df, "file_path", order="row_seq").drop("row_seq")


def detect_content_drift(versions_df: DataFrame) -> DataFrame:
    """Return the files whose current checksum differs from that of the landed version."""
    return (
        _filter_data_files(versions_df)
        .select("file_path", "row_seq", "received_at", *fingerprint())
        .groupBy("file_path")
        .agg(
            expr("count(DISTINCT row_seq) AS version_count"),
            expr("min_by(sha256, row_seq) AS landed_sha256"),
            expr("max_by(sha256, row_seq) AS current_sha256"),
            expr("min_by(received_at, row_seq) AS landed_at"),
            expr("max_by(received_at, row_seq) AS current_at"),
        )
        .filter("landed_sha256 != current_sha256")
    )


def _filter_data_files(versions_df: DataFrame) -> DataFrame:
    is_manifest = substring_index("file_path", "/", -1) == MANIFEST_NAME
    return versions_df.filter(has_supported_suffix() & ~is_manifest)


def _filter_top_level_files(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(col("file_path").rlike(_DROP_FILE_PATTERN)).withColumns(
        {
            "drop_name": regexp_extract("file_path", _DROP_FILE_PATTERN, 1),
            "dataset": regexp_extract("file_path", _DROP_FILE_PATTERN, 2),
        }
    )


def _is_source_dataset() -> Column:
    return col("dataset").isin(*(dataset.name for dataset in SOURCE_DATASETS))


def _file_format() -> Column:
    return lower(regexp_extract("file_path", _SUFFIX_PATTERN, 1))


def _with_file_metadata(versions_df: DataFrame) -> DataFrame:
    """Add ``file_format``, ``record_count`` and sorted ``column_names``.

    The record count and column names are null for unreadable files.
    """
    content = col("content")
    file_format = col("file_format")
    json_values = coalesce(parse_json_array(content), parse_json_object(content).value)
    json_keys = expr(
        "flatten(transform(_json_values, value -> coalesce(json_object_keys(value), array())))"
    )
    column_names = coalesce(csv_fields(get("_csv_records", 0)), json_keys)
    record_count = (
        "coalesce(nullif(array_size(_csv_records), 0) - 1, array_size(_json_values))"
    )
    return (
        versions_df.withColumn("file_format", _file_format())
        .withColumns(
            {
                "_csv_records": when(file_format == "csv", parse_csv_records(content)),
                "_json_values": when(file_format == "json", json_values),
            }
        )
        .withColumns(
            {
                "record_count": expr(f"bigint({record_count})"),
                "column_names": sort_array(array_distinct(column_names)),
            }
        )
    )
