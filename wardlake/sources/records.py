"""Parse the current versions of delivered files into raw records.

Nothing is dropped silently. Each parser returns a ``problem`` column, which is null for valid
records and holds the rejection reason for invalid files or records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, size, upper, when

from wardlake.functions.documents import (
    csv_fields,
    parse_csv_header,
    parse_csv_records,
    parse_json_array,
    parse_json_object,
)
from wardlake.operators.dedup import first_per_key
from wardlake.sources.catalog import GENES, LAB_RANGES, Dataset
from wardlake.sources.folder import CSV_NULL_TOKENS
from wardlake.sources.formats import keyed_entry_columns


def parse_csv_files(versions_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each ``DROP/<dataset>.csv`` into one row per record, matching columns by header name.

    Files missing a required column and records with more fields than the header are flagged in
    ``problem``. Short records are padded with nulls.
    """
    column_names = dataset.schema.names
    files_df = (
        _get_latest_versions(versions_df, rf"{dataset.name}\.(?i:csv)")
        .withColumn("header", parse_csv_header(col("content")))
        .selectExpr(
            "file_path",
            "content",
            "size(header) AS width",
            f"transform(array{(*column_names,)}, name -> int(array_position(header, name))) AS places",
            f"array_except(array{(*dataset.required,)}, header) AS missing",
        )
        .withColumn(
            "records", when(size("missing") == 0, parse_csv_records(col("content")))
        )
    )
    column_exprs = (
        f"IF(get(fields, places[{i}] - 1) IN {CSV_NULL_TOKENS}, NULL, get(fields, places[{i}] - 1))"
        f" AS {name}"
        for i, name in enumerate(column_names)
    )
    return (
        files_df.selectExpr("*", "posexplode_outer(records) AS (position, record)")
        .filter("position IS DISTINCT FROM 0")
        .withColumn("fields", csv_fields(col("record")))
        .selectExpr(
            "file_path",
            "bigint(position) AS record_no",
            *column_exprs,
            """CASE WHEN missing IS NULL THEN 'no header'
                    WHEN size(missing) > 0 THEN 'missing columns: ' || array_join(missing, ', ')
                    WHEN size(fields) > width THEN size(fields) || ' fields, header has ' || width
               END AS problem""",
        )
    )


def parse_json_files(versions_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse each ``DROP/<dataset>.json`` into one ``record`` struct per array element.

    Elements are parsed individually with the declared schema, so a type mismatch nulls only the
    affected field.
    """
    files_df = _get_latest_versions(versions_df, rf"{dataset.name}\.(?i:json)")
    elements_df = _explode_entries(
        files_df, parse_json_array(col("content")), "not a valid JSON array"
    )
    return elements_df.select(
        "file_path",
        "record_no",
        from_json("entry", dataset.schema).alias("record"),
        "problem",
    )


def parse_lab_ranges(versions_df: DataFrame) -> DataFrame:
    """Parse each drop's lab reference ranges into one row per uppercased test name."""
    entries_df = _parse_keyed_entries(versions_df, LAB_RANGES).withColumn(
        "test_name", upper("test_name")
    )
    return _deduplicate_by_name(entries_df, "test_name")


def parse_genes(versions_df: DataFrame) -> DataFrame:
    """Parse each drop's gene reference into one row per symbol. Null cancer lists become empty."""
    entries_df = _parse_keyed_entries(versions_df, GENES).withColumn(
        "associated_cancers", expr("coalesce(associated_cancers, array())")
    )
    return _deduplicate_by_name(entries_df, "gene")


def _get_latest_versions(
    versions_df: DataFrame, relative_path_pattern: str
) -> DataFrame:
    matching_df = versions_df.filter(
        col("file_path").rlike(rf"^[^/]*/{relative_path_pattern}\z")
    )
    return first_per_key(matching_df, "file_path", order="row_seq DESC")


def _explode_entries(
    files_df: DataFrame, entries: Column, error_message: str
) -> DataFrame:
    """Explode ``entries`` into numbered rows, or a single ``problem`` row if it is null."""
    return (
        files_df.select("file_path", entries.alias("entries"))
        .selectExpr("*", f"IF(entries IS NULL, '{error_message}', NULL) AS problem")
        .selectExpr(
            "file_path", "problem", "posexplode_outer(entries) AS (position, entry)"
        )
        .filter("position IS NOT NULL OR problem IS NOT NULL")
        .selectExpr("file_path", "position + 1L AS record_no", "entry", "problem")
    )


def _parse_keyed_entries(versions_df: DataFrame, dataset: Dataset) -> DataFrame:
    files_df = _get_latest_versions(versions_df, rf"reference/{dataset.name}\.json")
    entries_df = _explode_entries(
        files_df, parse_json_object(col("content")), "not a valid JSON object"
    )
    return entries_df.select(
        "file_path", *keyed_entry_columns(dataset, col("entry")), "record_no", "problem"
    )


def _deduplicate_by_name(entries_df: DataFrame, name_column: str) -> DataFrame:
    return first_per_key(
        entries_df, "file_path", name_column, order="record_no DESC"
    ).drop("record_no")
