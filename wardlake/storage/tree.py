"""List, inspect and copy the files under a directory on the executors, using chunked I/O.

Spark's built-in file sources skip empty and hidden files, and load each file as a single value.
"""

import csv
import hashlib
import io
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from wardlake.storage import files
from wardlake.workers import Batches, Columns, to_column_batches, locate, map_batches

COLUMN_LIST_TYPE = "array<struct<name: string, dtype: string>>"

_CHUNK_BYTES = 1 << 22
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")

# A file's row count and its columns as (name, type) pairs. Both are None if it is unreadable.
FileMetadata = tuple[int | None, list[tuple[str, str]] | None]


def list_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursively list each file's relative ``file_name`` and ``byte_count``.

    Top-level directories are traversed in parallel, and the result is repartitioned evenly.
    The result is empty if ``base_dir`` does not exist.
    """
    base_dir = files.qualify_path(spark, base_dir)
    num_partitions = spark.sparkContext.defaultParallelism
    file_system, root = locate(base_dir)
    root_entries = file_system.get_file_info(FileSelector(root, allow_not_found=True))
    names = pa.table(
        {
            "file_name": pa.array(
                [entry.base_name for entry in root_entries], pa.string()
            )
        }
    )

    def walk(file_system: FileSystem, root: str, file_name: str) -> Iterator[tuple]:
        entry = file_system.get_file_info(files.join(root, file_name))
        selector = FileSelector(entry.path, recursive=True)
        file_infos = [entry] if entry.is_file else file_system.get_file_info(selector)
        return (
            (info.path[len(root) :].lstrip("/"), info.size)
            for info in file_infos
            if info.is_file
        )

    entries_df = spark.createDataFrame(names)
    return map_files(
        entries_df, base_dir, walk, "file_name string, byte_count long"
    ).repartition(num_partitions)


def map_files(
    df: DataFrame, base_dir: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``.

    ``func`` receives the file system and path of ``base_dir``, plus the row's values as keyword
    arguments.
    """
    base_dir = files.qualify_path(df.sparkSession, base_dir)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        file_system, root = locate(base_dir)
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_column_batches(
            result for row in rows for result in func(file_system, root, **row)
        )

    return map_batches(df, process_partition, schema)


def describe_files(files_df: DataFrame, base_dir: str) -> DataFrame:
    """Add each listed file's ``row_count``, ``schema`` and ``sha256_checksum``."""

    def describe_file(
        file_system: FileSystem, root: str, file_name: str, byte_count: int
    ) -> list[tuple]:
        input_file = file_system.open_input_file(files.join(root, file_name))
        digest = hashlib.sha256()
        with io.BufferedReader(input_file) as stream:
            for chunk in _iter_chunks(stream):
                digest.update(chunk)
            stream.seek(0)
            row_count, columns = _METADATA_READERS[
                file_name.rpartition(".")[2].lower()
            ](stream)
        return [(file_name, row_count, byte_count, columns, digest.hexdigest())]

    schema = (
        f"file_name string, row_count long, byte_count long, schema {COLUMN_LIST_TYPE},"
        " sha256_checksum string"
    )
    return map_files(
        files_df.select("file_name", "byte_count"), base_dir, describe_file, schema
    )


def list_columns(files_df: DataFrame, base_dir: str, file_format: str) -> DataFrame:
    """Read each file's ``columns`` from its CSV header or Parquet footer; null if unavailable."""

    def read_column_names(
        file_system: FileSystem, root: str, file_name: str
    ) -> list[tuple]:
        with io.BufferedReader(
            file_system.open_input_file(files.join(root, file_name))
        ) as stream:
            if file_format == "csv":
                return [(file_name, next(_csv_records(stream), None))]
            _, columns = _read_parquet_metadata(stream)
        return [(file_name, columns and [name for name, _ in columns])]

    schema = "file_name string, columns array<string>"
    return map_files(files_df.select("file_name"), base_dir, read_column_names, schema)


def copy_files(files_df: DataFrame, source_dir: str, target_dir: str) -> DataFrame:
    """Copy the listed files to ``target_dir``, preserving their relative paths.

    The copy is lazy and runs when the returned DataFrame is evaluated.
    """
    target_dir = files.qualify_path(files_df.sparkSession, target_dir)

    def copy_file(file_system: FileSystem, root: str, file_name: str) -> list[tuple]:
        with file_system.open_input_file(files.join(root, file_name)) as stream:
            write_atomically(*locate(target_dir), file_name, _iter_chunks(stream))
        return [(file_name,)]

    return map_files(
        files_df.select("file_name"), source_dir, copy_file, "file_name string"
    )


def write_atomically(
    file_system: FileSystem, root: str, file_name: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    path = files.join(root, file_name)
    parent_dir = path.rpartition("/")[0]
    temp_path = files.join(parent_dir, f".{uuid.uuid4().hex}.unfinished")
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            stream.writelines(chunks)
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def read_chunks(file_system: FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file's contents in chunks of a few megabytes."""
    with file_system.open_input_file(path) as stream:
        yield from _iter_chunks(stream)


def _iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, _CHUNK_BYTES), b"")


def _read_parquet_metadata(stream: BinaryIO) -> FileMetadata:
    try:
        footer = pq.read_metadata(stream)
    except (pa.ArrowInvalid, OSError):
        return None, None
    return footer.num_rows, [
        (field.name, str(field.type)) for field in footer.schema.to_arrow_schema()
    ]


def _csv_records(stream: BinaryIO) -> Iterator[list[str]]:
    """Parse CSV records delimited by unquoted line feeds, skipping empty lines and any BOM."""
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="\n")
    return filter(None, csv.reader(_BARE_CR_PATTERN.sub(" ", line) for line in lines))


def _read_csv_metadata(stream: BinaryIO) -> FileMetadata:
    records = _csv_records(stream)
    if (header := next(records, None)) is None:
        return None, None
    return sum(1 for _ in records), [(name, "string") for name in header]


def _read_json_metadata(stream: BinaryIO) -> FileMetadata:
    """Return a JSON file's record count and columns.

    Objects are parsed as tuples of key-value pairs to preserve duplicate keys.
    ``parse_constant=int`` rejects NaN and Infinity.
    """
    try:
        text = stream.read().decode()
        document = json.loads(
            text, object_pairs_hook=tuple, parse_int=str, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(document, list | tuple):
        return None, None
    records = (
        document if isinstance(document, list) else [value for _, value in document]
    )
    field_names = {
        name for record in records if isinstance(record, tuple) for name, _ in record
    }
    return len(records), [
        (name.encode(errors="replace").decode(), "json") for name in sorted(field_names)
    ]


_METADATA_READERS = {
    "csv": _read_csv_metadata,
    "json": _read_json_metadata,
    "parquet": _read_parquet_metadata,
}
