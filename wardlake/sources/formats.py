"""Readers for each file format. Values are returned raw, with text read as strings.

A dataset is a single file or all files under a folder, recursively. Each file is validated
separately: one that is malformed or lacks a required column fails the job with an error naming it.
"""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    lit,
    lower,
    ltrim,
    map_keys,
    posexplode,
    raise_error,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wardlake.functions.documents import (
    csv_fields,
    is_single_json_value,
    parse_json_object,
)
from wardlake.functions.names import quoted
from wardlake.sources.catalog import (
    KEYED_DATASETS,
    LINEAGE_TYPES,
    SUPPORTED_FORMATS,
    Dataset,
)
from wardlake.storage import files, tree

# Standard CSV: quoted fields may contain line breaks, and quotes are escaped by doubling.
_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}
# Holds the raw text of a CSV record whose field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_misfit"
# Marker files, checksums and temporary output, which Spark's readers skip.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))"
_RECURSIVE_OPTIONS = {"recursiveFileLookup": "true"}


class SourceError(ValueError):
    """A dataset is missing, has an unsupported format or lacks a required column."""


def file_format(path: str) -> str | None:
    """Return the format for a path's suffix (case-insensitive), or None if it is unsupported."""
    stem, _, suffix = path.rstrip("/").rpartition(".")
    return suffix.lower() if stem and suffix.lower() in SUPPORTED_FORMATS else None


def read_dataset(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a dataset from a file or folder, inferring the format from the path's suffix."""
    readers = {"csv": _read_csv, "json": _read_json, "parquet": _read_parquet}
    reader = readers.get(file_format(path))
    if reader is None:
        raise SourceError(
            f"{path} has none of the supported suffixes {SUPPORTED_FORMATS}"
        )
    if file_format(path) != "json" and files.is_folder(spark, path):
        files_df = tree.list_files(spark, path).where(
            ~col("file_name").rlike(_HIDDEN_PATH_PATTERN)
        )
        columns_df = tree.list_columns(files_df, path, file_format(path))
        if file_format(path) == "parquet" and "basePath" in listing_options(
            spark, path
        ):
            partition_columns = regexp_extract_all("file_name", lit("([^/=]+)=[^/]*/"))
            columns_df = columns_df.withColumn(
                "columns", concat("columns", partition_columns)
            )
        _validate_file_columns(
            columns_df.withColumn("file", concat(lit(f"{path}/"), "file_name")), dataset
        )
    df = reader(spark, path, dataset)
    _require_columns(path, df.columns, dataset)
    return df


def listing_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return reader options: partition discovery for key=value folders, else recursive lookup."""
    names = [
        name
        for name in files.list_names(spark, path)
        if not re.search(_HIDDEN_PATH_PATTERN, name)
    ]
    is_partitioned = names and all("=" in name for name in names)
    return (
        {"basePath": path, "recursiveFileLookup": "false"}
        if is_partitioned
        else _RECURSIVE_OPTIONS
    )


def keyed_entry_columns(dataset: Dataset, entry: Column) -> list[Column]:
    """Extract the dataset's columns from a (key, value) entry of its keyed JSON document."""
    key_field, *value_fields = dataset.schema.fields
    parsed = from_json(entry.value, StructType(value_fields))
    return [
        entry.key.alias(key_field.name),
        *(parsed[field.name].alias(field.name) for field in value_fields),
    ]


def _validate_file_columns(columns_df: DataFrame, dataset: Dataset) -> None:
    """Raise ``SourceError`` for the first file whose ``columns`` are null or lack a required one."""
    required = lit([name.lower() for name in dataset.required])
    missing = array_except(required, transform("columns", lower))
    for invalid_row in (
        columns_df.where(missing.isNull() | (size(missing) > 0)).orderBy("file").take(1)
    ):
        _require_columns(invalid_row.file, invalid_row.columns, dataset)


def _require_columns(path: str, columns: list[str] | None, dataset: Dataset) -> None:
    if columns is None:
        raise SourceError(f"{path} is empty or malformed")
    present = {name.lower() for name in columns}
    if missing := [name for name in dataset.required if name.lower() not in present]:
        raise SourceError(f"{path} lacks the required columns {missing}")


def _read_parquet(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read all stored columns. ``SourceFolder.read`` casts them to the declared types.

    Enforcing the declared schema here would drop extra columns. If the footer matches it, an
    explicit schema is passed only to skip Spark's schema inference job.
    """
    declared_schema = dataset.table_schema
    if footer := files.read_parquet_footer(spark, path):
        file_schema = pq.read_schema(pa.BufferReader(footer))
        expected_types = {
            field.name: field.type for field in to_arrow_schema(declared_schema)
        }
        if all(expected_types.get(field.name) == field.type for field in file_schema):
            read_schema = StructType(
                [declared_schema[name] for name in file_schema.names]
            )
            return spark.read.schema(read_schema).parquet(path)
    return spark.read.options(**listing_options(spark, path), mergeSchema=True).parquet(
        path
    )


def _read_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read data columns as strings. Short records are null-padded; extra fields fail the job.

    Spark maps a schema to CSV columns by position, so the schema is built from the header. With
    enforceSchema off, a file whose header differs fails the job instead of shifting columns.
    """
    # Disable partition discovery, or partition columns would be mistaken for header columns.
    options = _CSV_OPTIONS | _RECURSIVE_OPTIONS
    header = spark.read.options(**options).csv(path).columns
    _require_columns(path, header or None, dataset)
    df = (
        spark.read.schema(
            StructType([*map(_raw_field, [*header, _CORRUPT_RECORD_COLUMN])])
        )
        .options(
            **options,
            enforceSchema=False,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        .csv(path)
    )
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    last_column = col(quoted(header[-1]))
    is_short = last_column.isNull() & (size(csv_fields(corrupt_record)) <= len(header))
    error_expr = raise_error(f"{path} has a record with more fields than its header")
    return df.where(
        when(corrupt_record.isNull() | is_short, True).otherwise(error_expr)
    ).drop(_CORRUPT_RECORD_COLUMN)


def _read_json(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    if dataset in KEYED_DATASETS:
        return _read_keyed_json(spark, path, dataset)
    # JSON has no header, so detecting missing or extra fields requires scanning the records.
    options = {
        "multiLine": _validate_json(spark, path, dataset),
        "mode": "FAILFAST",
        **_RECURSIVE_OPTIONS,
    }
    inferred_schema = (
        spark.read.json(path, primitivesAsString=True, **options).schema
        or dataset.schema
    )
    declared_types = {field.name.lower(): field.dataType for field in dataset.schema}
    schema, parsed_columns = StructType(), {}
    for source_field in inferred_schema:
        is_nested = isinstance(
            declared_types.get(source_field.name.lower()), StructType
        )
        if is_nested and _has_fields(
            source_field.dataType, declared_types[source_field.name.lower()]
        ):
            schema.add(source_field)
            continue
        schema.add(_raw_field(source_field.name))
        if is_nested:
            parsed_columns[source_field.name] = _parse_nested_object(
                source_field.name, declared_types[source_field.name.lower()]
            )
    return spark.read.json(path, schema, **options).withColumns(parsed_columns)


def _validate_json(spark: SparkSession, path: str, dataset: Dataset) -> bool:
    """Validate every file. Return True for one document per file, or False for JSON Lines.

    Content after the first value of a file or line is rejected, as Spark would silently ignore it.
    """
    text = ltrim("value", lit("\ufeff \t\r\n"))
    first_line_df = (
        spark.read.text(path, **_RECURSIVE_OPTIONS).where(text != "").limit(1)
    )
    is_json_lines = first_line_df.where(
        text.startswith("{") & is_single_json_value(text, strict=False)
    ).count()
    documents_df = spark.read.text(
        path, wholetext=not is_json_lines, **_RECURSIVE_OPTIONS
    ).where(text != "")
    json_array = when(text.startswith("{"), concat(lit("["), text, lit("]"))).otherwise(
        text
    )
    records = from_json(json_array, "array<map<string, string>>")
    field_names = array_distinct(flatten(transform(records, map_keys)))
    columns_df = (
        documents_df.where(~text.rlike(r"^\[\s*+\]\s*+\z"))
        .select(
            col("_metadata.file_path").alias("file"),
            when(is_single_json_value(text, strict=False), field_names).alias("names"),
        )
        .selectExpr(
            "file", "names IS NULL AS is_malformed", "explode_outer(names) AS name"
        )
        .groupBy("file")
        .agg(expr("IF(bool_or(is_malformed), NULL, collect_set(name)) AS columns"))
    )
    _validate_file_columns(columns_df, dataset)
    return not is_json_lines


def _has_fields(inferred_type: DataType, declared_schema: StructType) -> bool:
    """Check whether the inferred type is a struct containing all declared fields as strings."""
    fields = inferred_type.fields if isinstance(inferred_type, StructType) else []
    string_fields = {
        field.name.lower() for field in fields if isinstance(field.dataType, StringType)
    }
    return string_fields.issuperset(map(str.lower, declared_schema.names))


def _parse_nested_object(column: str, schema: StructType) -> Column:
    """Parse a JSON column into a struct. A non-object value nulls only this column."""

    def to_struct(field_map: Column) -> Column:
        fields = (
            coalesce(field_map[name], field_map[name.lower()]).alias(name)
            for name in schema.names
        )
        return when(field_map.isNotNull(), struct(*fields))

    # Use transform so that the JSON is parsed once rather than once per field.
    return transform(
        array(from_json(quoted(column), "map<string, string>")), to_struct
    )[0]


def _read_keyed_json(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    entries = coalesce(
        parse_json_object(col("value")),
        raise_error(f"{path} is not a valid JSON object"),
    )
    return (
        spark.read.text(path, wholetext=True, **_RECURSIVE_OPTIONS)
        .select(posexplode(entries).alias("position", "member"))
        .select(
            *keyed_entry_columns(dataset, col("member")),
            expr("position + 1L AS row_seq"),
        )
    )


def _raw_field(name: str) -> StructField:
    """Build the field for a raw CSV or JSON column. All but the lineage columns are strings."""
    return StructField(name, LINEAGE_TYPES.get(name, StringType()))
